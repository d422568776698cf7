-- pledge_ledger_exclusive: DuckDB statement of the result, over the source tables as views.
WITH lender_names AS (
  SELECT map, tax_id, entity, upper(entity) AS entity_upper FROM (
    SELECT *, row_number() OVER (PARTITION BY map, tax_id ORDER BY sheet_row) AS rn FROM (
      SELECT 'creditor' AS map, tax_id, entity, sheet_row FROM creditor_map
      UNION ALL SELECT 'lessor' AS map, tax_id, entity, sheet_row FROM lessor_map) u) v
  WHERE rn = 1),
sheet AS (
  SELECT *, (CASE WHEN regexp_full_match(trim(creditor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(creditor_id) AS DOUBLE) = floor(TRY_CAST(trim(creditor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(creditor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(creditor_id) AS DOUBLE) AS BIGINT) END) AS cid, (CASE WHEN regexp_full_match(trim(lessor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(lessor_id) AS DOUBLE) = floor(TRY_CAST(trim(lessor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(lessor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(lessor_id) AS DOUBLE) AS BIGINT) END) AS lid FROM registrations WHERE regexp_matches(source_file, '^[0-9]{2}\.[0-9]{6}')),
routed AS (
  SELECT s.reg_year, s.reg_month, s.brand,
    CASE WHEN s.pledge2 = 'SI' THEN CAST(s.cid AS VARCHAR) WHEN s.leasing = 'SI' THEN CAST(s.lid AS VARCHAR)
         WHEN s.pledge2 IS NOT NULL AND s.leasing IS NOT NULL THEN '' END AS nit,
    s.vehicle_id, n.entity_upper AS entity
  FROM sheet s LEFT JOIN lender_names n
    ON (s.pledge2 = 'SI' AND n.map = 'creditor' AND n.tax_id IS NOT DISTINCT FROM s.cid)
    OR (coalesce(s.pledge2, '') <> 'SI' AND s.leasing = 'SI' AND n.map = 'lessor' AND n.tax_id IS NOT DISTINCT FROM s.lid))
SELECT reg_year, reg_month, brand, CAST(tax_id AS VARCHAR) AS nit, vehicle_id, upper(entity) AS entity FROM pledge_history
UNION ALL SELECT * FROM routed
