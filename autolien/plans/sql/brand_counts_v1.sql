-- brand_counts_v1: DuckDB statement of the result, over the source tables as views.
WITH lender_names AS (
  SELECT map, tax_id, entity, upper(entity) AS entity_upper FROM (
    SELECT *, row_number() OVER (PARTITION BY map, tax_id ORDER BY sheet_row) AS rn FROM (
      SELECT 'creditor' AS map, tax_id, entity, sheet_row FROM creditor_map
      UNION ALL SELECT 'lessor' AS map, tax_id, entity, sheet_row FROM lessor_map) u) v
  WHERE rn = 1),
regs1 AS (
  SELECT *, (CASE WHEN regexp_full_match(trim(creditor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(creditor_id) AS DOUBLE) = floor(TRY_CAST(trim(creditor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(creditor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(creditor_id) AS DOUBLE) AS BIGINT) END) AS creditor_tax_id,
    CASE WHEN regexp_matches(source_file, '^[0-9]{2}\.[0-9]{6}') THEN (CASE WHEN regexp_matches(source_file, '^[0-9]{2}\.[0-9]{6}') AND regexp_full_match(substr(source_file, 6, 4), '[0-9]+') AND regexp_full_match(substr(source_file, 4, 2), '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(substr(source_file, 6, 4) AS INT), CAST(substr(source_file, 4, 2) AS INT), 1) AS DATE) END) ELSE TRY_CAST(printf('%04d-%02d-%02d', reg_year, reg_month, 1) AS DATE) END AS fc
  FROM registrations),
base_v1 AS (
  SELECT r.source_file, r.source_row, r.vehicle_id, r.reg_year, r.reg_month, r.fc,
    (CASE WHEN r.brand IN ('MERCEDES BENZ', 'MERCEDES-BENZ') THEN 'MERCEDES-BENZ' WHEN r.brand IN ('MITSUBISHI FUSO', 'MITSUBISHI') THEN 'MITSUBISHI' WHEN r.brand IN ('SINOTRUK SITRAK', 'SINOTRUK') THEN 'SINOTRUK' WHEN r.brand IN ('CAN-AM', 'CAN AM') THEN 'fizz' ELSE r.brand END) AS brand, upper(r.zone) AS zone, r.family, r.market_type, r.pledge1, r.leasing,
    r.creditor_tax_id, c.entity AS creditor_name, l.entity AS lessor_name,
    CASE WHEN r.leasing = 'SI' AND l.entity IS NULL THEN 'LEASING ' || coalesce(c.entity, 'NA')
         WHEN r.pledge1 = 'SI' THEN c.entity ELSE 'NO_INFO' END AS financier,
    r.lessor_id
  FROM regs1 r
  LEFT JOIN lender_names c ON c.map = 'creditor' AND c.tax_id IS NOT DISTINCT FROM r.creditor_tax_id
  LEFT JOIN lender_names l ON l.map = 'lessor' AND l.tax_id IS NOT DISTINCT FROM r.creditor_tax_id)
SELECT fc, brand, zone, family, financier, pledge1, market_type, count(*) AS vehicles
FROM base_v1 GROUP BY ALL
