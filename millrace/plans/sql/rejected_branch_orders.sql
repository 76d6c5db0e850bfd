-- uses: branches
SELECT 'order' AS kind, site, orderid, custname AS detail, reasons
FROM checked_orders WHERE len(reasons) > 0
UNION ALL
SELECT 'line' AS kind, l.site, l.orderid, l.prodname AS detail,
  list_filter([
    CASE WHEN o.orderid IS NULL THEN 'orphan' END,
    CASE WHEN o.refused THEN 'order_rejected' END,
    CASE WHEN p.prodname IS NULL THEN 'product' END
  ], lambda x: x IS NOT NULL) AS reasons
FROM distinct_lines l
LEFT JOIN (SELECT site, orderid, bool_or(len(reasons) > 0) AS refused FROM checked_orders GROUP BY site, orderid) o
  ON l.site = o.site AND l.orderid = o.orderid
LEFT JOIN product_ids p ON l.prodname = p.prodname
WHERE o.orderid IS NULL OR o.refused OR p.prodname IS NULL
