-- uses: branches
SELECT CAST(k.central_orderid AS BIGINT) AS orderid,
  CAST(coalesce(c.custid, n.custid) AS BIGINT) AS custid,
  CAST(k.sellerid AS INTEGER) AS sellerid, k.odate, k.saletotal AS ototal, k.delsatisfac,
  k.orderid AS txid, TIMESTAMP '2000-01-01 00:00:00' AS tx_ingesttimestamp, k.site
FROM keyed_orders k
LEFT JOIN central_ids c ON c.custfname = k.cparts[1] AND c.custlname = k.cparts[-1]
LEFT JOIN new_customer_rows n ON n.cfirst = k.cparts[1] AND n.clast = k.cparts[-1]
