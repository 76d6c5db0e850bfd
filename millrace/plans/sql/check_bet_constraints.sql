SELECT bet_id, rule, CAST(rows AS BIGINT) AS rows FROM (
  SELECT bet_id, 'not_null:customer_id' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS rows FROM bet_log WHERE bet_id >= 50369 GROUP BY bet_id
  UNION ALL SELECT bet_id, 'not_null:game_id', count(*) FILTER (WHERE game_id IS NULL) FROM bet_log WHERE bet_id >= 50369 GROUP BY bet_id
  UNION ALL SELECT bet_id, 'primary_key', CASE WHEN count(*) > 1 THEN count(*) ELSE 0 END FROM bet_log WHERE bet_id >= 50369 GROUP BY bet_id
  UNION ALL SELECT bet_id, 'length:game_id', count(*) FILTER (WHERE length(game_id) > 50) FROM bet_log WHERE bet_id >= 50369 GROUP BY bet_id
  UNION ALL SELECT bet_id, 'length:bet_on', count(*) FILTER (WHERE length(bet_on) > 50) FROM bet_log WHERE bet_id >= 50369 GROUP BY bet_id
) t WHERE rows > 0
