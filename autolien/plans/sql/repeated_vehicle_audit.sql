-- repeated_vehicle_audit: DuckDB statement of the result, over the source tables as views.
WITH d AS (SELECT DISTINCT * FROM registrations),
s AS (SELECT *, regexp_replace(vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') AS vid FROM d WHERE vehicle_id IS NOT NULL)
SELECT vid AS vehicle_id, count(*) AS reports, count(DISTINCT source_file) AS files,
  count(DISTINCT CASE WHEN reg_year IS NOT NULL AND reg_month IS NOT NULL AND reg_day IS NOT NULL
                      THEN (reg_year, reg_month, reg_day) END) AS dates,
  count(DISTINCT brand) AS brands, count(DISTINCT coalesce(pledge1, chr(0) || 'null')) AS financed_flags
FROM s GROUP BY vid HAVING count(*) >= 2
