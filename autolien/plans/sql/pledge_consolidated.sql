-- pledge_consolidated: DuckDB statement of the result, over the source tables as views.
WITH lender_names AS (
  SELECT map, tax_id, entity, upper(entity) AS entity_upper FROM (
    SELECT *, row_number() OVER (PARTITION BY map, tax_id ORDER BY sheet_row) AS rn FROM (
      SELECT 'creditor' AS map, tax_id, entity, sheet_row FROM creditor_map
      UNION ALL SELECT 'lessor' AS map, tax_id, entity, sheet_row FROM lessor_map) u) v
  WHERE rn = 1),
src AS (
  SELECT *, (CASE WHEN regexp_full_match(trim(creditor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(creditor_id) AS DOUBLE) = floor(TRY_CAST(trim(creditor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(creditor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(creditor_id) AS DOUBLE) AS BIGINT) END) AS cid, (CASE WHEN regexp_full_match(trim(lessor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(lessor_id) AS DOUBLE) = floor(TRY_CAST(trim(lessor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(lessor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(lessor_id) AS DOUBLE) AS BIGINT) END) AS lid, regexp_matches(source_file, '^[0-9]{2}\.[0-9]{6}') AS monthly,
    CASE WHEN regexp_matches(source_file, '^[0-9]{2}\.[0-9]{6}') THEN (CASE WHEN regexp_matches(source_file, '^[0-9]{2}\.[0-9]{6}') AND regexp_full_match(substr(source_file, 6, 4), '[0-9]+') AND regexp_full_match(substr(source_file, 4, 2), '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(substr(source_file, 6, 4) AS INT), CAST(substr(source_file, 4, 2) AS INT), 1) AS DATE) END) ELSE TRY_CAST(printf('%04d-%02d-%02d', reg_year, reg_month, 1) AS DATE) END AS fc,
    CASE WHEN pledge2 = 'SI' THEN CAST(((CASE WHEN regexp_full_match(trim(creditor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(creditor_id) AS DOUBLE) = floor(TRY_CAST(trim(creditor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(creditor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(creditor_id) AS DOUBLE) AS BIGINT) END)) AS VARCHAR)
         WHEN leasing = 'SI' THEN CAST(((CASE WHEN regexp_full_match(trim(lessor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(lessor_id) AS DOUBLE) = floor(TRY_CAST(trim(lessor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(lessor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(lessor_id) AS DOUBLE) AS BIGINT) END)) AS VARCHAR)
         WHEN pledge2 IS NOT NULL AND leasing IS NOT NULL THEN '' END AS nit
  FROM registrations),
routes AS (
  SELECT *, 'creditor' AS route, cid AS route_key FROM src WHERE pledge2 = 'SI'
  UNION ALL SELECT *, 'lessor', lid FROM src WHERE leasing = 'SI'
  UNION ALL SELECT *, 'lessor', lid FROM src WHERE monthly AND pledge2 IS NOT NULL AND leasing IS NOT NULL AND pledge2 <> 'SI' AND leasing <> 'SI'
  UNION ALL SELECT *, 'creditor', cid FROM src WHERE NOT monthly AND pledge2 IS NOT NULL AND leasing IS NOT NULL AND pledge2 <> 'SI' AND leasing <> 'SI'
  UNION ALL SELECT *, 'creditor', cid FROM src WHERE NOT monthly AND (pledge2 IS NULL OR leasing IS NULL))
SELECT r.source_file, r.source_row, r.vehicle_id, r.reg_year, r.reg_month, r.brand, r.fc, r.route, r.nit, n.entity_upper AS entity
FROM routes r LEFT JOIN lender_names n ON n.map = r.route AND n.tax_id IS NOT DISTINCT FROM r.route_key
