-- invalid_date_audit: DuckDB statement of the result, over the source tables as views.
SELECT source_file, source_row, reg_year, reg_month, reg_day,
  CASE WHEN reg_year IS NULL OR reg_month IS NULL OR reg_day IS NULL THEN 'missing' ELSE 'impossible' END AS reason
FROM registrations WHERE TRY_CAST(printf('%04d-%02d-%02d', reg_year, reg_month, reg_day) AS DATE) IS NULL
