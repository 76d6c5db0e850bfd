-- uses: branches
SELECT CAST(d AS INTEGER) AS days_delay, CAST(sum(qty) AS BIGINT) AS num_trailer, avg(delsatisfac) AS avgcsat
FROM (SELECT datediff('day', promisedate, builtdate) AS d, qty, delsatisfac FROM central_lines)
WHERE d > 0 GROUP BY d ORDER BY d
