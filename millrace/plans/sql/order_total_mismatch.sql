SELECT o.site, o.orderid, o.saletotal, CAST(l.lines_total AS DECIMAL(18,2)) AS lines_total,
  CAST(coalesce(l.n_lines, 0) AS BIGINT) AS n_lines,
  CAST(o.saletotal - l.lines_total AS DECIMAL(18,2)) AS difference
FROM (SELECT DISTINCT * FROM branch_orders) o
LEFT JOIN (SELECT site, orderid, count(*) AS n_lines, sum(linetotal) AS lines_total
           FROM (SELECT DISTINCT * FROM branch_lines) GROUP BY site, orderid) l
  ON o.site = l.site AND o.orderid = l.orderid
WHERE o.saletotal IS NULL OR coalesce(l.n_lines, 0) = 0 OR o.saletotal - l.lines_total <> 0
