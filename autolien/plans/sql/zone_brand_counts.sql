-- zone_brand_counts: DuckDB statement of the result, over the source tables as views.
WITH lender_names AS (
  SELECT map, tax_id, entity, upper(entity) AS entity_upper FROM (
    SELECT *, row_number() OVER (PARTITION BY map, tax_id ORDER BY sheet_row) AS rn FROM (
      SELECT 'creditor' AS map, tax_id, entity, sheet_row FROM creditor_map
      UNION ALL SELECT 'lessor' AS map, tax_id, entity, sheet_row FROM lessor_map) u) v
  WHERE rn = 1),
regs2 AS (
  SELECT *, (CASE WHEN regexp_full_match(trim(creditor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(creditor_id) AS DOUBLE) = floor(TRY_CAST(trim(creditor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(creditor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(creditor_id) AS DOUBLE) AS BIGINT) END) AS creditor_tax_id FROM registrations WHERE market_type IN ('VP', 'VU')),
base_v2 AS (
  SELECT r.source_file, r.source_row, r.vehicle_id, TRY_CAST(printf('%04d-%02d-%02d', r.reg_year, r.reg_month, r.reg_day) AS DATE) AS reg_date,
    (CASE WHEN r.brand IN ('MERCEDES BENZ', 'MERCEDES-BENZ') THEN 'MERCEDES-BENZ' WHEN r.brand IN ('MITSUBISHI FUSO', 'MITSUBISHI') THEN 'MITSUBISHI' WHEN r.brand IN ('SINOTRUK SITRAK', 'SINOTRUK') THEN 'SINOTRUK' WHEN r.brand IN ('CAN-AM', 'CAN AM') THEN 'fizz' ELSE r.brand END) AS brand, r.line, r.family, r.fuel, upper(r.department) AS department,
    upper(r.zone) AS zone, r.municipality, r.creditor_tax_id, c.entity AS creditor_name,
    CASE WHEN r.leasing = 'SI' THEN 'LEASING ' || coalesce(c.entity, 'NA')
         WHEN r.pledge1 = 'SI' THEN c.entity ELSE 'NO_INFO' END AS financier,
    CASE WHEN r.leasing = 'SI' THEN 'LEASING ' WHEN r.pledge1 = 'SI' THEN 'NO LEASING ' ELSE 'NO PRENDA' END AS financing_type,
    CASE WHEN r.leasing = 'SI' OR r.pledge1 = 'SI' THEN 'SI' ELSE 'NO' END AS financed
  FROM regs2 r
  LEFT JOIN lender_names c ON c.map = 'creditor' AND c.tax_id IS NOT DISTINCT FROM r.creditor_tax_id),
alias_map AS (
  SELECT variant, min(canonical) AS canonical FROM showroom_alias
  WHERE variant IS NOT NULL AND canonical IS NOT NULL GROUP BY variant),
vehicle_dim AS (
  SELECT regexp_replace(vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') AS vehicle_id, showroom, site_id FROM (
    SELECT r.vehicle_id, coalesce(a.canonical, upper(r.showroom)) AS showroom, r.site_id,
      row_number() OVER (PARTITION BY r.vehicle_id ORDER BY
        coalesce(CASE WHEN regexp_full_match(substr(r.extract_file, 4, 4), '[0-9]{4}') THEN CAST(substr(r.extract_file, 4, 4) AS INT) END, 99999),
        r.extract_file, r.source_row) AS rn
    FROM registry r LEFT JOIN alias_map a ON a.variant = upper(r.showroom)) x WHERE rn = 1),
site_dim AS (
  SELECT DISTINCT site_id, site_name, country, city, longitude, latitude, upper(site_name) AS sala FROM sites),
fact AS (
  SELECT b.source_file, b.source_row, regexp_replace(b.vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') AS vehicle_id, b.reg_date, b.brand, b.line, b.family, b.fuel,
    b.department, b.zone, b.municipality, b.creditor_tax_id, b.creditor_name, b.financier, b.financing_type, b.financed,
    v.showroom, v.site_id, s.site_name, s.country, s.city, s.longitude, s.latitude
  FROM base_v2 b
  LEFT JOIN vehicle_dim v ON regexp_replace(b.vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') IS NOT DISTINCT FROM v.vehicle_id
  LEFT JOIN site_dim s ON v.site_id IS NOT DISTINCT FROM s.site_id),
zone_dim AS (
  SELECT DISTINCT coalesce(a.canonical, upper(z.showroom)) AS sala, upper(z.market) AS market, upper(z.sales_zone) AS sales_zone
  FROM zones z LEFT JOIN alias_map a ON a.variant = upper(z.showroom))
SELECT CAST(date_trunc('month', f.reg_date) AS DATE) AS month_start, z.sales_zone, f.brand, count(*) AS vehicles
FROM fact f LEFT JOIN zone_dim z ON upper(f.site_name) IS NOT DISTINCT FROM z.sala
WHERE f.reg_date IS NOT NULL GROUP BY ALL
