-- lender_map_conflicts: DuckDB statement of the result, over the source tables as views.
WITH u AS (
  SELECT 'creditor' AS map, tax_id, entity, sheet_row FROM creditor_map
  UNION ALL SELECT 'lessor', tax_id, entity, sheet_row FROM lessor_map),
g AS (SELECT map, tax_id, count(DISTINCT coalesce(entity, chr(0) || 'null')) AS names, arg_min_null(entity, sheet_row) AS kept
      FROM u GROUP BY map, tax_id)
SELECT map, tax_id, names, kept,
  tax_id IS NOT NULL AND EXISTS (SELECT 1 FROM creditor_map c WHERE c.tax_id = g.tax_id)
  AND EXISTS (SELECT 1 FROM lessor_map l WHERE l.tax_id = g.tax_id) AS in_both
FROM g WHERE names >= 2
