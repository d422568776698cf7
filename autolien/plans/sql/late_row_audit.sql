-- late_row_audit: DuckDB statement of the result, over the source tables as views.
WITH x AS (
  SELECT (CASE WHEN regexp_matches(source_file, '^[0-9]{2}\.[0-9]{6}') AND regexp_full_match(substr(source_file, 6, 4), '[0-9]+') AND regexp_full_match(substr(source_file, 4, 2), '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(substr(source_file, 6, 4) AS INT), CAST(substr(source_file, 4, 2) AS INT), 1) AS DATE) END) AS file_month, TRY_CAST(printf('%04d-%02d-%02d', reg_year, reg_month, 1) AS DATE) AS reg_month_start FROM registrations)
SELECT file_month, reg_month_start, count(*) AS rows,
  CAST((year(file_month) * 12 + month(file_month)) - (year(reg_month_start) * 12 + month(reg_month_start)) AS INT) AS months_late
FROM x WHERE file_month IS NOT NULL AND reg_month_start IS NOT NULL AND reg_month_start < file_month
GROUP BY file_month, reg_month_start
