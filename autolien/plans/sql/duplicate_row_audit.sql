-- duplicate_row_audit: DuckDB statement of the result, over the source tables as views.
WITH g AS (SELECT r, count(*) AS copies FROM (SELECT registrations AS r FROM registrations) x GROUP BY r HAVING count(*) >= 2)
SELECT r.source_file AS source_file, r.source_row AS source_row, r.vehicle_id AS vehicle_id, copies FROM g
