WITH records AS (
  SELECT DISTINCT file_name, line_no, line FROM landing_lines WHERE line_no > 1
), sizes AS (
  SELECT file_name, count(*) AS n FROM records GROUP BY file_name
), met AS (
  SELECT b.file_name, a.file_name AS repeats_file, count(*) AS n
  FROM records a JOIN records b ON a.line_no = b.line_no AND a.line = b.line AND a.file_name <> b.file_name
  GROUP BY ALL
)
SELECT m.file_name, m.repeats_file, m.n AS records, b.n - m.n AS extra_records
FROM met m JOIN sizes a ON a.file_name = m.repeats_file JOIN sizes b ON b.file_name = m.file_name
WHERE m.n = a.n AND (b.n > a.n OR m.file_name > m.repeats_file)
