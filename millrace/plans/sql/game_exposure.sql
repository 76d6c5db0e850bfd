-- uses: games, bets
SELECT b.game_id, CAST(count(*) AS BIGINT) AS n_bets,
  CAST(coalesce(sum(b.bet_amount) FILTER (WHERE b.bet_on = 'over'), 0) AS BIGINT) AS stake_over,
  CAST(coalesce(sum(b.bet_amount) FILTER (WHERE b.bet_on <> 'over' AND b.bet_on = 'under'), 0) AS BIGINT) AS stake_under,
  CAST(coalesce(sum(b.bet_amount) FILTER (WHERE b.bet_on NOT IN ('over', 'under') AND b.bet_on = g.team_home), 0) AS BIGINT) AS stake_home,
  CAST(coalesce(sum(b.bet_amount) FILTER (WHERE b.bet_on NOT IN ('over', 'under') AND b.bet_on IS DISTINCT FROM g.team_home
                                               AND b.bet_on = g.team_away), 0) AS BIGINT) AS stake_away,
  CAST(coalesce(sum(b.bet_amount) FILTER (WHERE b.bet_on IS NULL OR (b.bet_on NOT IN ('over', 'under')
                                               AND b.bet_on IS DISTINCT FROM g.team_home
                                               AND b.bet_on IS DISTINCT FROM g.team_away)), 0) AS BIGINT) AS stake_other,
  CAST(sum(b.commission) AS BIGINT) AS total_commission
FROM load_bets b LEFT JOIN load_games g ON b.game_id = g.game_id
GROUP BY b.game_id
