-- uses: games, bets, customers
SELECT c.customer_id, c.customer_fname AS first_name, c.customer_lname AS last_name,
  CAST(count(*) AS BIGINT) AS bets_placed, CAST(count(*) FILTER (WHERE b.result = 'win') AS BIGINT) AS bets_won,
  CAST(round(CAST(100 * count(*) FILTER (WHERE b.result = 'win') AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS winning_percentage,
  CAST(coalesce(sum(2 * b.bet_amount) FILTER (WHERE b.result = 'win'), 0) AS BIGINT) AS total_amount_won
FROM load_bets b JOIN load_bettors c ON b.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_fname, c.customer_lname
HAVING count(*) >= 6
ORDER BY winning_percentage DESC, total_amount_won DESC, c.customer_id
LIMIT 10
