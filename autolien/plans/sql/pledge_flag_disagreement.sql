-- pledge_flag_disagreement: DuckDB statement of the result, over the source tables as views.
SELECT source_file, pledge1, pledge2, count(*) AS rows,
  pledge1 IS NOT DISTINCT FROM pledge2 AS agree FROM registrations GROUP BY ALL
