-- uses: games, bets
, starts AS (
  SELECT customer_id, min(date_trunc('month', placed_at)) AS cohort FROM chosen_bets GROUP BY customer_id
), counts AS (
  SELECT cohort, datediff('month', cohort, placed_at) AS month_no, count(DISTINCT customer_id) AS active
  FROM chosen_bets JOIN starts USING (customer_id) GROUP BY ALL
), sizes AS (
  SELECT cohort, count(*) AS size FROM starts GROUP BY cohort
)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(month_no AS INTEGER) AS month_no, size AS cohort_size,
  active AS active_customers,
  -- whole hundredths, halves up
  ((20000 * active + size) // (2 * size)) / 100.0 AS retention_pct
FROM counts JOIN sizes USING (cohort)
