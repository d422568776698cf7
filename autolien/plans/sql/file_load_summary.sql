-- file_load_summary: DuckDB statement of the result, over the source tables as views.
WITH landed AS (SELECT source_file, source_row, vehicle_id, file_date, reg_date, creditor_tax_id, lessor_tax_id,
  CASE WHEN reg_date IS NULL THEN 'bad_date'
       WHEN (creditor_id IS NOT NULL AND trim(creditor_id) <> '' AND creditor_tax_id IS NULL)
         OR (lessor_id IS NOT NULL AND trim(lessor_id) <> '' AND lessor_tax_id IS NULL) THEN 'bad_tax_id'
       ELSE 'ok' END AS row_status
FROM (SELECT *, (CASE WHEN regexp_matches(source_file, '^[0-9]{2}\.[0-9]{6}') AND regexp_full_match(substr(source_file, 6, 4), '[0-9]+') AND regexp_full_match(substr(source_file, 4, 2), '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(substr(source_file, 6, 4) AS INT), CAST(substr(source_file, 4, 2) AS INT), 1) AS DATE) END) AS file_date, TRY_CAST(printf('%04d-%02d-%02d', reg_year, reg_month, reg_day) AS DATE) AS reg_date,
        (CASE WHEN regexp_full_match(trim(creditor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(creditor_id) AS DOUBLE) = floor(TRY_CAST(trim(creditor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(creditor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(creditor_id) AS DOUBLE) AS BIGINT) END) AS creditor_tax_id, (CASE WHEN regexp_full_match(trim(lessor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(lessor_id) AS DOUBLE) = floor(TRY_CAST(trim(lessor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(lessor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(lessor_id) AS DOUBLE) AS BIGINT) END) AS lessor_tax_id FROM registrations) x)
SELECT source_file, count(*) AS rows, count(*) - count(DISTINCT source_row) AS exact_repeats,
  count(*) FILTER (WHERE row_status = 'bad_date') AS bad_date,
  count(*) FILTER (WHERE row_status = 'bad_tax_id') AS bad_tax_id,
  count(DISTINCT vehicle_id) AS vehicles
FROM landed GROUP BY source_file
