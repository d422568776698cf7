-- filename_report_date: DuckDB statement of the result, over the source tables as views.
SELECT source_file,
  CASE WHEN regexp_full_match(substr(source_file, 6, 4), '[0-9]+') AND regexp_full_match(substr(source_file, 4, 2), '[0-9]+')
    THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(substr(source_file, 6, 4) AS INT), CAST(substr(source_file, 4, 2) AS INT), 1) AS DATE) END AS ledger_date,
  CASE WHEN regexp_full_match(substr(source_file, 1, 2), '[0-9]+') AND regexp_full_match(substr(source_file, 4, 2), '[0-9]+')
    THEN TRY_CAST(printf('%04d-%02d-%02d', 2022, CAST(substr(source_file, 4, 2) AS INT), CAST(substr(source_file, 1, 2) AS INT)) AS DATE) END AS market_date,
  count(*) AS rows
FROM registrations GROUP BY source_file
