-- uses: branches
SELECT s.spid, s.spfname AS firstname, s.splname AS lastname, s.sitename AS location,
  CAST(count(*) AS BIGINT) AS trailercnt,
  CAST(sum(q.up_lines) AS BIGINT) AS upgradescnt,
  CAST(sum(q.up_rev) AS DECIMAL(18,2)) AS upgrade_rev,
  (CAST(sign(sum(q.up_cents)) * ((2 * abs(sum(q.up_cents)) + count(*)) // (2 * count(*))) AS DECIMAL(18,0)) * 0.01)::DECIMAL(18,2)
    AS avg_upsell_per_trailer
FROM (
  SELECT central_orderid, sellerid,
    bool_or(category = 'Trailers') AS has_trailer,
    count(*) FILTER (WHERE category = 'Upgrades') AS up_lines,
    coalesce(sum(linetotal) FILTER (WHERE category = 'Upgrades'), 0) AS up_rev,
    coalesce(sum(CAST(linetotal * 100 AS BIGINT)) FILTER (WHERE category = 'Upgrades'), 0) AS up_cents
  FROM central_lines GROUP BY central_orderid, sellerid
) q
JOIN sales_staff s ON s.spid = q.sellerid
WHERE q.has_trailer AND s.termdate IS NULL
GROUP BY s.spid, s.spfname, s.splname, s.sitename
ORDER BY avg_upsell_per_trailer DESC, s.spid
