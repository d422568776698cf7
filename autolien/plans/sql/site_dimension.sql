-- site_dimension: DuckDB statement of the result, over the source tables as views.
WITH site_dim AS (
  SELECT DISTINCT site_id, site_name, country, city, longitude, latitude, upper(site_name) AS sala FROM sites)
SELECT * FROM site_dim
