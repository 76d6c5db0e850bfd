-- uses: branches
SELECT CAST(k.sellerid AS INTEGER) AS sellerid, CAST(date_trunc('month', k.odate) AS DATE) AS month,
  CAST(count(*) AS BIGINT) AS orders, CAST(sum(k.saletotal) AS DECIMAL(18,2)) AS revenue,
  CAST(coalesce(sum(cl.n), 0) AS BIGINT) AS lines, CAST(coalesce(sum(cl.u), 0) AS BIGINT) AS units
FROM keyed_orders k
LEFT JOIN (SELECT central_orderid, count(*) AS n, sum(qty) AS u FROM central_lines GROUP BY central_orderid) cl
  ON cl.central_orderid = k.central_orderid
GROUP BY 1, 2
