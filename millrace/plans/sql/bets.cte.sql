ranked_bets AS (
  SELECT *,
    row_number() OVER (PARTITION BY bet_id ORDER BY bet_amount DESC NULLS LAST, placed_at ASC NULLS LAST,
                       bet_on ASC NULLS LAST, game_id ASC NULLS LAST, customer_id ASC NULLS LAST) AS rn
  FROM bet_log WHERE bet_id >= 50369
),
chosen_bets AS (
  SELECT bet_id, customer_id, game_id, bet_amount, bet_on, placed_at FROM ranked_bets
  WHERE rn = 1 AND customer_id IS NOT NULL AND game_id IS NOT NULL AND bet_amount IS NOT NULL
),
settled_bets AS (
  SELECT b.bet_id, b.customer_id, b.game_id, b.bet_amount, b.bet_on, b.placed_at,
    CASE
      WHEN g.game_id IS NULL THEN 'unknown'
      WHEN b.bet_on = 'over' THEN CASE
        WHEN g.over_under_line IS NULL THEN 'push'
        WHEN g.score_home + g.score_away > g.over_under_line THEN 'win'
        WHEN g.score_home + g.score_away < g.over_under_line THEN 'loss' ELSE 'push' END
      WHEN b.bet_on = 'under' THEN CASE
        WHEN g.over_under_line IS NULL THEN 'push'
        WHEN g.score_home + g.score_away < g.over_under_line THEN 'win'
        WHEN g.score_home + g.score_away > g.over_under_line THEN 'loss' ELSE 'push' END
      WHEN b.bet_on = g.team_home THEN CASE
        WHEN g.spread_favorite IS NULL THEN 'push'
        WHEN g.score_home - g.score_away > g.spread_favorite THEN 'win'
        WHEN g.score_home - g.score_away < g.spread_favorite THEN 'loss' ELSE 'push' END
      WHEN b.bet_on = g.team_away THEN CASE
        WHEN g.spread_favorite IS NULL THEN 'push'
        WHEN g.score_away - g.score_home > -g.spread_favorite THEN 'win'
        WHEN g.score_away - g.score_home < -g.spread_favorite THEN 'loss' ELSE 'push' END
      ELSE 'unknown' END AS result,
    CAST(round(
        0.10 * least(CAST(b.bet_amount AS DECIMAL(18,0)), 1000)
      + 0.08 * greatest(least(CAST(b.bet_amount AS DECIMAL(18,0)), 5000) - 1000, 0)
      + 0.06 * greatest(CAST(b.bet_amount AS DECIMAL(18,0)) - 5000, 0), 0) AS INTEGER) AS commission
  FROM chosen_bets b LEFT JOIN load_games g ON b.game_id = g.game_id
),
load_bets AS (
  SELECT bet_id, customer_id, game_id, bet_amount, bet_on, result, commission FROM settled_bets
)
