-- registry_window: DuckDB statement of the result, over the source tables as views.
WITH registry_window AS (
  SELECT vehicle_id, upper(vin) AS vin, reg_year, reg_month, brand, zone, family, upper(showroom) AS showroom,
    upper(dealer) AS dealer, site_id, extract_file, source_row
  FROM registry WHERE reg_year = 2022 AND reg_month >= 5)
SELECT * FROM registry_window
