-- uses: games, bets
SELECT schedule_week, CAST(count(*) AS BIGINT) AS total_games,
  CAST(count(*) FILTER (WHERE comm < stake) AS BIGINT) AS winner_games,
  CAST(count(*) FILTER (WHERE NOT (comm < stake)) AS BIGINT) AS loser_games,
  CAST(round(CAST(100 * count(*) FILTER (WHERE comm < stake) AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS percent_winners,
  CAST(round(CAST(100 * count(*) FILTER (WHERE NOT (comm < stake)) AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS percent_losers
FROM (SELECT g.game_id, g.schedule_week, sum(b.commission) AS comm, sum(b.bet_amount) AS stake
      FROM load_games g JOIN load_bets b ON g.game_id = b.game_id
      WHERE g.schedule_season = 2023 GROUP BY g.game_id, g.schedule_week) t
GROUP BY schedule_week ORDER BY schedule_week
