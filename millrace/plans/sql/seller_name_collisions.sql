-- uses: branches
SELECT CAST(s.spid AS INTEGER) AS spid, s.spfname, s.splname, s.sitename, CAST(s.termdate AS DATE) AS termdate,
  CAST(i.spid AS INTEGER) AS credited_spid,
  (SELECT count(*) FROM keyed_orders k WHERE k.sellerid = i.spid) AS orders
FROM sales_staff s JOIN staff_ids i ON s.spfname = i.spfname AND s.splname = i.splname
WHERE EXISTS (SELECT 1 FROM sales_staff o WHERE o.spfname = s.spfname AND o.splname = s.splname AND o.spid <> s.spid)
