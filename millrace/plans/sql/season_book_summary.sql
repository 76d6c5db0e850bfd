-- uses: games, bets
SELECT schedule_season, CAST(count(*) AS BIGINT) AS bets, CAST(sum(bet_amount) AS BIGINT) AS total_stake,
  CAST(sum(commission) AS BIGINT) AS total_commission,
  CAST(sum(CASE WHEN result = 'win' THEN 2 * bet_amount WHEN result = 'push' THEN bet_amount - commission ELSE 0 END) AS BIGINT) AS payouts,
  CAST(sum(bet_amount) + sum(commission)
       - sum(CASE WHEN result = 'win' THEN 2 * bet_amount WHEN result = 'push' THEN bet_amount - commission ELSE 0 END) AS BIGINT) AS book_net,
  CAST(round(CAST(100 * (sum(bet_amount) + sum(commission)
       - sum(CASE WHEN result = 'win' THEN 2 * bet_amount WHEN result = 'push' THEN bet_amount - commission ELSE 0 END)) AS DECIMAL(38,10))
       / nullif(sum(bet_amount), 0), 2) AS DOUBLE) AS hold_pct
FROM load_bets b JOIN load_games g USING (game_id)
GROUP BY schedule_season
