-- whitespace_key_collisions: DuckDB statement of the result, over the source tables as views.
WITH ids AS (
  SELECT 'registrations' AS table_name, vehicle_id FROM registrations WHERE vehicle_id IS NOT NULL
  UNION ALL SELECT 'registry', vehicle_id FROM registry WHERE vehicle_id IS NOT NULL)
SELECT table_name, regexp_replace(vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') AS vehicle_id, count(DISTINCT vehicle_id) AS raw_forms, count(*) AS rows
FROM ids GROUP BY 1, 2 HAVING count(DISTINCT vehicle_id) >= 2
