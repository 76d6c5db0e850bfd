-- uses: games, bets
, favorites AS (
  SELECT g.*, (SELECT list(f.team_name) FROM franchises f
               WHERE f.team_id = g.team_favorite_id AND f.team_name IN (g.team_home, g.team_away)) AS named
  FROM load_games g
),
reviewed AS (
  SELECT b.*, (CASE WHEN g.named[1] = g.team_home THEN 1 ELSE -1 END * (g.score_home - g.score_away) + g.spread_favorite)
              * CASE WHEN b.bet_on = g.named[1] THEN 1 ELSE -1 END AS ahead
  FROM load_bets b JOIN favorites g ON b.game_id = g.game_id AND b.bet_on IN (g.team_home, g.team_away)
  WHERE len(g.named) = 1 AND g.spread_favorite IS NOT NULL
),
fair AS (SELECT *, CASE sign(ahead) WHEN 1 THEN 'win' WHEN -1 THEN 'loss' ELSE 'push' END AS fair_result FROM reviewed)
SELECT bet_id, customer_id, game_id, bet_on, result, fair_result,
  CAST(CASE fair_result WHEN 'win' THEN 2 * bet_amount WHEN 'push' THEN bet_amount - commission ELSE 0 END
     - CASE result WHEN 'win' THEN 2 * bet_amount WHEN 'push' THEN bet_amount - commission ELSE 0 END AS BIGINT) AS payout_change
FROM fair WHERE fair_result <> result
