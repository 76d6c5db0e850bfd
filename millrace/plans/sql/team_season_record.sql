-- uses: games, bets
-- One row for each team of a game, seen from that team's side, then one sum for each team.
SELECT * FROM (
WITH picks AS (
  SELECT game_id, bet_on, count(*) AS n, min(bet_amount) AS least FROM load_bets GROUP BY ALL
), sides AS (
  SELECT game_id, team_home AS team, team_away AS rival, score_home - score_away AS lead, spread_favorite
  FROM load_games WHERE schedule_season = 2023
  UNION ALL
  SELECT game_id, team_away, team_home, score_away - score_home, spread_favorite
  FROM load_games WHERE schedule_season = 2023
), seen AS (
  SELECT team, lead, spread_favorite,
    (SELECT sum(n) FROM picks p WHERE p.game_id = s.game_id AND p.bet_on = s.team) AS backed,
    (SELECT sum(n) FROM picks p WHERE p.game_id = s.game_id AND p.bet_on = s.rival) AS opposed,
    coalesce((SELECT min(least) FROM picks p WHERE p.game_id = s.game_id) < 0, false) AS refund
  FROM sides s
)
SELECT team AS team_name,
  count_if(lead > 0) AS num_wins,
  count_if(lead < 0) AS num_losses,
  count_if(lead > 0 AND (refund OR lead > abs(spread_favorite))) AS num_beat_spread,
  coalesce(sum(backed), 0)::BIGINT AS num_bets_for,
  coalesce(sum(opposed), 0)::BIGINT AS num_bets_against
FROM seen WHERE team IN (SELECT team_name FROM franchises)
GROUP BY team
) ORDER BY team_name
