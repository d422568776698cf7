-- registry_showroom_changes: DuckDB statement of the result, over the source tables as views.
WITH alias_map AS (
  SELECT variant, min(canonical) AS canonical FROM showroom_alias
  WHERE variant IS NOT NULL AND canonical IS NOT NULL GROUP BY variant),
r AS (SELECT r.vehicle_id, coalesce(a.canonical, upper(r.showroom)) AS showroom, r.extract_file, r.source_row,
        CASE WHEN regexp_full_match(substr(r.extract_file, 4, 4), '[0-9]{4}') THEN CAST(substr(r.extract_file, 4, 4) AS INT) END AS extract_year
      FROM registry r LEFT JOIN alias_map a ON a.variant = upper(r.showroom) WHERE r.vehicle_id IS NOT NULL),
f AS (SELECT vehicle_id, extract_year, showroom FROM (
        SELECT *, row_number() OVER (PARTITION BY vehicle_id, extract_year ORDER BY extract_file, source_row) AS rn
        FROM r WHERE extract_year IS NOT NULL) x WHERE rn = 1),
p AS (SELECT a.vehicle_id, a.extract_year AS earlier_year, a.showroom AS earlier_showroom,
        b.extract_year AS later_year, b.showroom AS later_showroom,
        row_number() OVER (PARTITION BY a.vehicle_id, a.extract_year ORDER BY b.extract_year) AS rn
      FROM f a JOIN f b ON a.vehicle_id = b.vehicle_id AND b.extract_year > a.extract_year)
SELECT vehicle_id, earlier_year, earlier_showroom, later_year, later_showroom FROM p
WHERE rn = 1 AND earlier_showroom IS DISTINCT FROM later_showroom
