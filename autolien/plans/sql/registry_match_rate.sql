-- registry_match_rate: DuckDB statement of the result, over the source tables as views.
WITH r AS (SELECT * FROM registrations WHERE reg_year IS NOT NULL AND reg_month IS NOT NULL)
SELECT reg_year, reg_month, brand, count(*) AS rows,
  count(*) FILTER (WHERE vehicle_id IN (SELECT vehicle_id FROM registry WHERE vehicle_id IS NOT NULL)) AS raw_matched,
  count(*) FILTER (WHERE regexp_replace(vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') IN (SELECT regexp_replace(vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') FROM registry WHERE vehicle_id IS NOT NULL)) AS clean_matched,
  count(*) FILTER (WHERE regexp_replace(vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') IN (SELECT regexp_replace(vehicle_id, '[ \t\n\x0B\f\r]', '', 'g') FROM registry WHERE vehicle_id IS NOT NULL)) / count(*) AS clean_rate
FROM r GROUP BY ALL
