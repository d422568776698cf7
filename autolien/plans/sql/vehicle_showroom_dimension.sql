-- vehicle_showroom_dimension: DuckDB statement of the result, over the source tables as views.
WITH alias_map AS (
  SELECT variant, min(canonical) AS canonical FROM showroom_alias
  WHERE variant IS NOT NULL AND canonical IS NOT NULL GROUP BY variant),
vehicle_dim AS (
  SELECT regexp_replace(vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') AS vehicle_id, showroom, site_id FROM (
    SELECT r.vehicle_id, coalesce(a.canonical, upper(r.showroom)) AS showroom, r.site_id,
      row_number() OVER (PARTITION BY r.vehicle_id ORDER BY
        coalesce(CASE WHEN regexp_full_match(substr(r.extract_file, 4, 4), '[0-9]{4}') THEN CAST(substr(r.extract_file, 4, 4) AS INT) END, 99999),
        r.extract_file, r.source_row) AS rn
    FROM registry r LEFT JOIN alias_map a ON a.variant = upper(r.showroom)) x WHERE rn = 1)
SELECT * FROM vehicle_dim
