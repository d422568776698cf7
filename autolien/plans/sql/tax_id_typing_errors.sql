-- tax_id_typing_errors: DuckDB statement of the result, over the source tables as views.
WITH parsed AS (
  SELECT creditor_id AS typed, count(*) AS rows,
    (CASE WHEN regexp_full_match(trim(creditor_id), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(creditor_id) AS DOUBLE) = floor(TRY_CAST(trim(creditor_id) AS DOUBLE)) AND abs(TRY_CAST(trim(creditor_id) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(creditor_id) AS DOUBLE) AS BIGINT) END) AS id
  FROM registrations WHERE creditor_id IS NOT NULL GROUP BY creditor_id),
typed AS (
  SELECT typed, rows, coalesce(CAST(abs(id) AS VARCHAR), regexp_replace(typed, '[^0-9]', '', 'g')) AS a FROM parsed
  WHERE id IS NULL OR id NOT IN (SELECT tax_id FROM creditor_map WHERE tax_id IS NOT NULL)),
known AS (SELECT DISTINCT tax_id, CAST(abs(tax_id) AS VARCHAR) AS b FROM creditor_map WHERE tax_id IS NOT NULL)
SELECT typed, tax_id,
  CASE WHEN a = b THEN 'format' WHEN length(a) < length(b) THEN 'missing' WHEN length(a) > length(b) THEN 'extra'
       WHEN levenshtein(a, b) = 1 THEN 'wrong' ELSE 'swapped' END AS error,
  EXISTS (SELECT 1 FROM creditor_map m WHERE m.tax_id = k.tax_id AND a = b || CAST(m.check_digit AS VARCHAR)) AS with_check_digit,
  rows
FROM typed JOIN known k ON a <> '' AND damerau_levenshtein(a, b) <= 1
