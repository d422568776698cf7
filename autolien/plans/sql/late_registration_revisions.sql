-- late_registration_revisions: DuckDB statement of the result, over the source tables as views.
WITH days AS (
  SELECT (CASE WHEN regexp_matches(source_file, '^[0-9]{2}\.[0-9]{6}') AND regexp_full_match(substr(source_file, 6, 4), '[0-9]+') AND regexp_full_match(substr(source_file, 4, 2), '[0-9]+') THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(substr(source_file, 6, 4) AS INT), CAST(substr(source_file, 4, 2) AS INT), 1) AS DATE) END) AS file_month,
    TRY_CAST(printf('%04d-%02d-%02d', reg_year, reg_month, reg_day) AS DATE) AS reg_date
  FROM registrations WHERE market_type IN ('VP', 'VU')),
added AS (SELECT file_month, reg_date, count(*) AS n FROM days WHERE reg_date IS NOT NULL GROUP BY ALL),
revised AS (
  SELECT a.*, coalesce((SELECT sum(b.n) FROM added b WHERE b.reg_date = a.reg_date
    AND (b.file_month IS NULL OR b.file_month < a.file_month)), 0) AS before FROM added a)
SELECT file_month, reg_date, before AS vehicles_before, n AS vehicles_added, before + n AS vehicles_after,
  CASE WHEN before > 0 THEN n / before END AS change
FROM revised WHERE reg_date < file_month
