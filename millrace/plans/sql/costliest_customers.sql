-- uses: games, bets, customers
SELECT c.customer_id, c.customer_fname AS first_name, c.customer_lname AS last_name,
  CAST(count(*) AS BIGINT) AS bets_placed, CAST(count(*) FILTER (WHERE b.result = 'win') AS BIGINT) AS bets_won,
  CAST(coalesce(sum(2 * b.bet_amount) FILTER (WHERE b.result = 'win'), 0) - sum(b.commission) AS BIGINT) AS net_loss
FROM load_bets b JOIN load_bettors c ON b.customer_id = c.customer_id
GROUP BY c.customer_id, c.customer_fname, c.customer_lname
ORDER BY net_loss DESC, c.customer_id
LIMIT 20
