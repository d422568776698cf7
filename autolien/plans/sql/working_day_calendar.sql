-- working_day_calendar: DuckDB statement of the result, over the source tables as views.
SELECT TRY_CAST(printf('%04d-%02d-%02d', cal_year, cal_month, cal_day) AS DATE) AS cal_date, working_day, holiday,
  month_working_days, working_day_index FROM working_days
