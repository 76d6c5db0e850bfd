-- uses: games, bets
, months AS (
  SELECT customer_id, CAST(date_trunc('month', placed_at) AS DATE) AS month, count(*) AS bets,
    CAST(sum(bet_amount) AS BIGINT) AS staked, CAST(sum(commission) AS BIGINT) AS commission,
    CAST(sum(CASE result WHEN 'win' THEN 2 * bet_amount WHEN 'push' THEN bet_amount - commission ELSE 0 END) AS BIGINT) AS payouts
  FROM settled_bets GROUP BY ALL
)
SELECT a.customer_id, a.month, a.bets,
  CAST(coalesce(sum(b.payouts - b.staked - b.commission) FILTER (b.month < a.month), 0) AS BIGINT) AS opening_balance,
  a.staked, a.commission, a.payouts, CAST(sum(b.payouts - b.staked - b.commission) AS BIGINT) AS closing_balance
FROM months a JOIN months b ON a.customer_id = b.customer_id AND b.month <= a.month
GROUP BY ALL
