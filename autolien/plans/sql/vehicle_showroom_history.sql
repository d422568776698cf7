-- vehicle_showroom_history: DuckDB statement of the result, over the source tables as views.
WITH alias_map AS (
  SELECT variant, min(canonical) AS canonical FROM showroom_alias
  WHERE variant IS NOT NULL AND canonical IS NOT NULL GROUP BY variant),
listed AS (
  SELECT regexp_replace(r.vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') AS vehicle_id,
    TRY_CAST(substr(extract_file, 4, 4) || '-' || substr(extract_file, 1, 2) || '-01' AS DATE) AS month,
    coalesce(a.canonical, upper(r.showroom)) AS showroom, site_id, extract_file, source_row
  FROM registry r LEFT JOIN alias_map a ON a.variant = upper(r.showroom)
  WHERE regexp_matches(extract_file, '^[0-9]{2}\.[0-9]{4}')),
monthly AS (
  SELECT * FROM listed WHERE vehicle_id <> '' AND month IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY vehicle_id, month ORDER BY extract_file, source_row) = 1),
-- The latest month up to the registration's, else the vehicle's first month.
valid AS (
  SELECT r.*, (SELECT coalesce(max(m.month) FILTER (m.month <= r.reg_date), min(m.month))
               FROM monthly m WHERE m.vehicle_id = r.vehicle_id AND r.reg_date IS NOT NULL) AS month
  FROM (SELECT source_file, source_row, regexp_replace(vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') AS vehicle_id,
          TRY_CAST(printf('%04d-%02d-%02d', reg_year, reg_month, reg_day) AS DATE) AS reg_date FROM registrations) r)
SELECT v.source_file, v.source_row, v.vehicle_id, v.reg_date, m.showroom, m.site_id,
  -- The period starts after the last earlier month with another place, if there is one ...
  (SELECT min(s.month) FROM monthly s WHERE s.vehicle_id = m.vehicle_id AND s.month <= m.month AND s.month >
     (SELECT max(o.month) FROM monthly o WHERE o.vehicle_id = m.vehicle_id AND o.month < m.month
        AND (o.showroom IS DISTINCT FROM m.showroom OR o.site_id IS DISTINCT FROM m.site_id))) AS valid_from,
  -- ... and ends before the next one.
  (SELECT CAST(min(o.month) - INTERVAL 1 DAY AS DATE) FROM monthly o WHERE o.vehicle_id = m.vehicle_id
     AND o.month > m.month AND (o.showroom IS DISTINCT FROM m.showroom OR o.site_id IS DISTINCT FROM m.site_id)) AS valid_to
FROM valid v LEFT JOIN monthly m ON m.vehicle_id = v.vehicle_id AND m.month = v.month
