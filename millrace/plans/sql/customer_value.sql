-- uses: games, bets
SELECT customer_id,
       CAST(sum(bet_amount) + sum(commission)
            - sum(CASE WHEN result = 'winner' THEN 2 * bet_amount
                       WHEN result = 'push' THEN bet_amount - commission ELSE 0 END) AS BIGINT) AS customer_value
FROM load_bets GROUP BY customer_id
