-- brand_normalization: DuckDB statement of the result, over the source tables as views.
SELECT brand AS brand_raw, (CASE WHEN brand IN ('MERCEDES BENZ', 'MERCEDES-BENZ') THEN 'MERCEDES-BENZ' WHEN brand IN ('MITSUBISHI FUSO', 'MITSUBISHI') THEN 'MITSUBISHI' WHEN brand IN ('SINOTRUK SITRAK', 'SINOTRUK') THEN 'SINOTRUK' WHEN brand IN ('CAN-AM', 'CAN AM') THEN 'fizz' ELSE brand END) AS brand, count(*) AS rows FROM registrations GROUP BY 1
