SELECT bet_id, CAST(sum(n) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_versions,
  CASE WHEN count(*) = 1 THEN 'repeat' ELSE 'conflict' END AS kind,
  min(bet_amount) AS min_amount, max(bet_amount) AS max_amount
FROM (SELECT bet_id, customer_id, game_id, bet_amount, bet_on, placed_at, count(*) AS n
      FROM bet_log GROUP BY ALL) v
GROUP BY bet_id HAVING sum(n) >= 2
