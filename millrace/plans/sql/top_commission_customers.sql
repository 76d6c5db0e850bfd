-- uses: games, bets, customers
SELECT c.customer_id, c.customer_fname AS first_name, c.customer_lname AS last_name,
       CAST(sum(b.commission) AS BIGINT) AS total_commission
FROM load_bets b JOIN load_bettors c ON b.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_fname, c.customer_lname
HAVING sum(b.commission) > 20000
ORDER BY total_commission DESC, c.customer_id
LIMIT 20
