-- Rows of each input.
SELECT 'main' AS source, CAST(count(*) AS BIGINT) AS row_count FROM temperature_wide
UNION ALL SELECT 'area_codes', CAST(count(*) AS BIGINT) FROM area_codes
UNION ALL SELECT 'element_codes', CAST(count(*) AS BIGINT) FROM element_codes
