-- uses: branches
SELECT category, site, CAST(count(*) AS BIGINT) AS lines, CAST(sum(qty) AS BIGINT) AS units,
  CAST(sum(linetotal) AS DECIMAL(18,2)) AS revenue, CAST(count(DISTINCT central_orderid) AS BIGINT) AS orders
FROM central_lines GROUP BY category, site
