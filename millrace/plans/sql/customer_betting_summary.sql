-- uses: games, bets
SELECT customer_id, CAST(count(*) AS BIGINT) AS bets,
  CAST(count(*) FILTER (WHERE result = 'win') AS BIGINT) AS wins,
  CAST(count(*) FILTER (WHERE result = 'loss') AS BIGINT) AS losses,
  CAST(count(*) FILTER (WHERE result = 'push') AS BIGINT) AS pushes,
  CAST(count(*) FILTER (WHERE result = 'unknown') AS BIGINT) AS unknowns,
  CAST(sum(bet_amount) AS BIGINT) AS total_stake, CAST(sum(commission) AS BIGINT) AS total_commission,
  CAST(sum(CASE WHEN result = 'win' THEN 2 * bet_amount WHEN result = 'push' THEN bet_amount - commission ELSE 0 END) AS BIGINT) AS payouts,
  min(placed_at) AS first_bet_at, max(placed_at) AS last_bet_at
FROM settled_bets GROUP BY customer_id
