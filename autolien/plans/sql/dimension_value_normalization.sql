-- dimension_value_normalization: DuckDB statement of the result, over the source tables as views.
WITH u AS (
  SELECT 'service' AS column_name, service AS raw FROM registrations
  UNION ALL SELECT 'segment', segment FROM registrations
  UNION ALL SELECT 'department', department FROM registrations
  UNION ALL SELECT 'zone', zone FROM registrations
  UNION ALL SELECT 'emissions', emissions FROM registrations)
SELECT column_name, raw, upper(raw) AS value, count(*) AS rows FROM u WHERE raw IS NOT NULL GROUP BY column_name, raw
