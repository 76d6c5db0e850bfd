-- uses: branches
SELECT
  CAST(row_number() OVER (ORDER BY k.central_orderid, l.prodname NULLS FIRST, l.qty NULLS FIRST,
                                   l.linetotal NULLS FIRST, l.builtdate NULLS FIRST) AS BIGINT) AS olid,
  CAST(k.central_orderid AS BIGINT) AS orderid,
  CAST(p.prodid AS INTEGER) AS productid,
  l.qty AS lineqty,
  CASE WHEN l.qty <> 0 THEN
    CAST(sign(CAST(l.linetotal * 100 AS BIGINT)) * sign(l.qty)
         * ((2 * abs(CAST(l.linetotal * 100 AS BIGINT)) + abs(l.qty)) // (2 * abs(l.qty))) AS DECIMAL(18,0)) * 0.01
  END::DECIMAL(18,2) AS lineprice,
  l.linetotal,
  k.promisedate,
  l.builtdate
FROM distinct_lines l
JOIN keyed_orders k ON l.site = k.site AND l.orderid = k.orderid
JOIN product_ids p ON l.prodname = p.prodname
