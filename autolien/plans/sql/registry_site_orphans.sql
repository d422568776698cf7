-- registry_site_orphans: DuckDB statement of the result, over the source tables as views.
SELECT site_id, count(*) AS rows, count(DISTINCT vehicle_id) AS vehicles FROM registry
WHERE site_id IS NOT NULL AND site_id NOT IN (SELECT site_id FROM sites WHERE site_id IS NOT NULL) GROUP BY site_id
