-- lender_name_map: DuckDB statement of the result, over the source tables as views.
WITH lender_names AS (
  SELECT map, tax_id, entity, upper(entity) AS entity_upper FROM (
    SELECT *, row_number() OVER (PARTITION BY map, tax_id ORDER BY sheet_row) AS rn FROM (
      SELECT 'creditor' AS map, tax_id, entity, sheet_row FROM creditor_map
      UNION ALL SELECT 'lessor' AS map, tax_id, entity, sheet_row FROM lessor_map) u) v
  WHERE rn = 1)
SELECT map, tax_id, entity, entity_upper FROM lender_names
