-- history_overlap_audit: DuckDB statement of the result, over the source tables as views.
WITH lender_names AS (
  SELECT map, tax_id, entity, upper(entity) AS entity_upper FROM (
    SELECT *, row_number() OVER (PARTITION BY map, tax_id ORDER BY sheet_row) AS rn FROM (
      SELECT 'creditor' AS map, tax_id, entity, sheet_row FROM creditor_map
      UNION ALL SELECT 'lessor' AS map, tax_id, entity, sheet_row FROM lessor_map) u) v
  WHERE rn = 1),
sheet AS (
  SELECT *, (CASE WHEN regexp_full_match(trim(creditor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(creditor_id) AS DOUBLE) = floor(TRY_CAST(trim(creditor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(creditor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(creditor_id) AS DOUBLE) AS BIGINT) END) AS cid, (CASE WHEN regexp_full_match(trim(lessor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(lessor_id) AS DOUBLE) = floor(TRY_CAST(trim(lessor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(lessor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(lessor_id) AS DOUBLE) AS BIGINT) END) AS lid,
    CASE WHEN pledge2 = 'SI' THEN CAST(((CASE WHEN regexp_full_match(trim(creditor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(creditor_id) AS DOUBLE) = floor(TRY_CAST(trim(creditor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(creditor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(creditor_id) AS DOUBLE) AS BIGINT) END)) AS VARCHAR)
         WHEN leasing = 'SI' THEN CAST(((CASE WHEN regexp_full_match(trim(lessor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(lessor_id) AS DOUBLE) = floor(TRY_CAST(trim(lessor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(lessor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(lessor_id) AS DOUBLE) AS BIGINT) END)) AS VARCHAR)
         WHEN pledge2 IS NOT NULL AND leasing IS NOT NULL THEN '' END AS nit
  FROM registrations WHERE regexp_matches(source_file, '^[0-9]{2}\.[0-9]{6}')),
routes AS (
  SELECT *, 'creditor' AS route, cid AS route_key FROM sheet WHERE pledge2 = 'SI'
  UNION ALL
  SELECT *, 'lessor' AS route, lid AS route_key FROM sheet
  WHERE leasing = 'SI' OR (pledge2 IS NOT NULL AND leasing IS NOT NULL AND pledge2 <> 'SI' AND leasing <> 'SI')),
routed AS (
  SELECT r.*, n.entity_upper AS entity FROM routes r
  LEFT JOIN lender_names n ON n.map = r.route AND n.tax_id IS NOT DISTINCT FROM r.route_key),
history AS (
  SELECT reg_year, reg_month, brand, CAST(tax_id AS VARCHAR) AS nit, vehicle_id, upper(entity) AS entity FROM pledge_history),
ledger AS (
  SELECT reg_year, reg_month, brand, nit, vehicle_id, entity FROM history
  UNION ALL SELECT reg_year, reg_month, brand, nit, vehicle_id, entity FROM routed),
h AS (SELECT vehicle_id, count(*) AS history_rows FROM pledge_history WHERE vehicle_id IS NOT NULL GROUP BY 1),
l AS (SELECT vehicle_id, count(*) AS ledger_rows FROM routed GROUP BY 1)
SELECT h.vehicle_id, h.history_rows, l.ledger_rows,
  EXISTS (SELECT 1 FROM pledge_history p JOIN routed r ON p.vehicle_id = r.vehicle_id AND CAST(p.tax_id AS VARCHAR) = r.nit
          WHERE p.vehicle_id = h.vehicle_id) AS same_lender
FROM h JOIN l ON h.vehicle_id = l.vehicle_id
