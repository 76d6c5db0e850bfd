SELECT file_name, CAST(count(*) - 1 AS BIGINT) AS data_lines
FROM landing_lines
WHERE suffix(file_name, 'csv') AND file_name NOT IN (SELECT filename FROM load_ledger WHERE filename IS NOT NULL)
GROUP BY file_name
