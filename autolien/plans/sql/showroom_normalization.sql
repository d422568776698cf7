-- showroom_normalization: DuckDB statement of the result, over the source tables as views.
WITH alias_map AS (
  SELECT variant, min(canonical) AS canonical FROM showroom_alias
  WHERE variant IS NOT NULL AND canonical IS NOT NULL GROUP BY variant)
SELECT r.showroom AS showroom_raw, coalesce(a.canonical, upper(r.showroom)) AS showroom, count(*) AS rows
FROM registry r LEFT JOIN alias_map a ON a.variant = upper(r.showroom) GROUP BY ALL
