-- uses: games, bets, customers
SELECT CAST(count(*) FILTER (WHERE total > 20000) AS BIGINT) AS customers_over_20k,
       CAST(count(*) AS BIGINT) AS total_customers,
       CAST(round(CAST(100 * count(*) FILTER (WHERE total > 20000) AS DECIMAL(38,10))
                  / nullif(count(*), 0), 2) AS DOUBLE) AS percent_gift_baskets
FROM (SELECT b.customer_id, sum(b.commission) AS total
      FROM load_bets b JOIN load_bettors c ON b.customer_id = c.customer_id GROUP BY b.customer_id) t
