-- site_zones: DuckDB statement of the result, over the source tables as views.
WITH alias_map AS (
  SELECT variant, min(canonical) AS canonical FROM showroom_alias
  WHERE variant IS NOT NULL AND canonical IS NOT NULL GROUP BY variant),
site_dim AS (
  SELECT DISTINCT site_id, site_name, country, city, longitude, latitude, upper(site_name) AS sala FROM sites),
zone_dim AS (
  SELECT DISTINCT coalesce(a.canonical, upper(z.showroom)) AS sala, upper(z.market) AS market, upper(z.sales_zone) AS sales_zone
  FROM zones z LEFT JOIN alias_map a ON a.variant = upper(z.showroom))
SELECT s.*, z.market, z.sales_zone FROM site_dim s LEFT JOIN zone_dim z ON s.sala IS NOT DISTINCT FROM z.sala
