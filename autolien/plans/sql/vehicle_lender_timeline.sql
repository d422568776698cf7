-- vehicle_lender_timeline: DuckDB statement of the result, over the source tables as views.
WITH resolved AS (
SELECT vehicle_id, reg_year, reg_month,
  CASE WHEN pledge2 = 'SI' THEN CAST(((CASE WHEN regexp_full_match(trim(creditor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(creditor_id) AS DOUBLE) = floor(TRY_CAST(trim(creditor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(creditor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(creditor_id) AS DOUBLE) AS BIGINT) END)) AS VARCHAR)
       WHEN leasing = 'SI' THEN CAST(((CASE WHEN regexp_full_match(trim(lessor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(lessor_id) AS DOUBLE) = floor(TRY_CAST(trim(lessor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(lessor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(lessor_id) AS DOUBLE) AS BIGINT) END)) AS VARCHAR)
       WHEN pledge2 IS NOT NULL AND leasing IS NOT NULL THEN '' END AS nit
FROM registrations),
reports AS (
  SELECT DISTINCT regexp_replace(vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') AS vehicle_id, tax_id,
    TRY_CAST(printf('%04d-%02d-01', reg_year, reg_month) AS DATE) AS month
  FROM (SELECT vehicle_id, reg_year, reg_month, TRY_CAST(nit AS BIGINT) AS tax_id FROM resolved
        UNION ALL SELECT vehicle_id, reg_year, reg_month, CAST(tax_id AS BIGINT) FROM pledge_history) u),
steps AS (
  SELECT *, lag(tax_id) OVER (PARTITION BY vehicle_id ORDER BY month, tax_id) AS before
  FROM reports WHERE vehicle_id <> '' AND tax_id <> 0 AND month IS NOT NULL),
spells AS (
  SELECT *, CAST(sum(CASE WHEN before = tax_id THEN 0 ELSE 1 END)
    OVER (PARTITION BY vehicle_id ORDER BY month, tax_id) AS INT) AS spell FROM steps),
kept AS (
  SELECT vehicle_id, spell, tax_id, min(month) AS from_month, max(month) AS last_month FROM spells GROUP BY ALL)
SELECT *, lag(tax_id) OVER (PARTITION BY vehicle_id ORDER BY spell) AS previous_tax_id FROM kept
