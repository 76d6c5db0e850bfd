distinct_orders AS (
  SELECT *, string_split(custname, ' ') AS cparts, string_split(salesperson, ' ') AS sparts,
    CASE site WHEN 'NRW' THEN 1 WHEN 'MSA' THEN 2 WHEN 'PIN' THEN 3 ELSE 4 END AS site_rank
  FROM (SELECT DISTINCT * FROM branch_orders)
),
staff_ids AS (
  SELECT spfname, splname, min(spid) AS spid FROM sales_staff GROUP BY spfname, splname
),
checked_orders AS (
  SELECT o.*, s.spid AS sellerid,
    list_filter([
      CASE WHEN NOT (len(o.cparts) = 2 AND length(o.cparts[1]) > 0 AND length(o.cparts[2]) > 0) THEN 'customer_name' END,
      CASE WHEN NOT (len(o.sparts) = 2 AND length(o.sparts[1]) > 0 AND length(o.sparts[2]) > 0) OR s.spid IS NULL
           THEN 'salesperson' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM distinct_orders o
  LEFT JOIN staff_ids s ON s.spfname = o.sparts[1] AND s.splname = o.sparts[-1]
),
keyed_orders AS (
  SELECT *, row_number() OVER (ORDER BY site_rank, orderid) AS central_orderid
  FROM checked_orders WHERE len(reasons) = 0
),
distinct_lines AS (
  SELECT DISTINCT * FROM branch_lines
),
product_ids AS (
  SELECT prodname, min(prodid) AS prodid FROM product_list GROUP BY prodname
)
,
central_lines AS (
  SELECT k.central_orderid, k.site, k.sellerid, k.delsatisfac, k.promisedate, p.prodid,
         pl.category, l.prodname, l.qty, l.linetotal, l.builtdate
  FROM distinct_lines l
  JOIN keyed_orders k ON l.site = k.site AND l.orderid = k.orderid
  JOIN product_ids p ON l.prodname = p.prodname
  JOIN product_list pl ON pl.prodid = p.prodid
)
,
central_ids AS (
  SELECT custfname, custlname, min(custid) AS custid FROM central_customers GROUP BY custfname, custlname
),
new_customer_rows AS (
  SELECT e.*, (SELECT max(custid) FROM central_customers) + 3
              + row_number() OVER (ORDER BY e.site_rank, e.odate, e.orderid) - 1 AS custid
  FROM (
    SELECT x.*, row_number() OVER (PARTITION BY cfirst, clast ORDER BY site_rank, odate, orderid) AS rn
    FROM (SELECT k.*, k.cparts[1] AS cfirst, k.cparts[-1] AS clast FROM keyed_orders k) x
    LEFT JOIN central_ids c ON c.custfname = x.cfirst AND c.custlname = x.clast
    WHERE c.custid IS NULL
  ) e
  WHERE e.rn = 1
)
