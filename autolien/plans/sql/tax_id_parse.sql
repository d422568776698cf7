-- tax_id_parse: DuckDB statement of the result, over the source tables as views.
WITH t AS (SELECT creditor_id AS raw FROM registrations UNION ALL SELECT lessor_id FROM registrations)
SELECT raw, (CASE WHEN regexp_full_match(trim(raw), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND TRY_CAST(trim(raw) AS DOUBLE) = floor(TRY_CAST(trim(raw) AS DOUBLE)) AND abs(TRY_CAST(trim(raw) AS DOUBLE)) < 9.2e18 THEN CAST(TRY_CAST(trim(raw) AS DOUBLE) AS BIGINT) END) AS tax_id, count(*) AS rows FROM t WHERE raw IS NOT NULL GROUP BY raw
