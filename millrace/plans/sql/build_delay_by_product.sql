-- uses: branches
SELECT CAST(prodid AS INTEGER) AS productid, CAST(count(*) AS BIGINT) AS built_lines,
  CAST(count(*) FILTER (WHERE d > 0) AS BIGINT) AS late_lines,
  CAST(round(CAST(100 * count(*) FILTER (WHERE d > 0) AS DECIMAL(38,10)) / count(*), 2) AS DOUBLE) AS late_pct,
  avg(d) FILTER (WHERE d > 0) AS mean_delay_late,
  CAST(max(d) AS INTEGER) AS max_delay
FROM (SELECT prodid, datediff('day', promisedate, builtdate) AS d FROM central_lines
      WHERE builtdate IS NOT NULL AND promisedate IS NOT NULL)
GROUP BY prodid
