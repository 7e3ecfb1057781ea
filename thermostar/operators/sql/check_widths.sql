-- Over-long texts and values that do not fit four-decimal storage.
SELECT 'staging' AS table_name, 'width:m49_code' AS rule,
       CAST(count(*) FILTER (WHERE length(rtrim(m49_code)) > 10) AS BIGINT) AS violations FROM long
UNION ALL SELECT 'staging', 'width:area_name', CAST(count(*) FILTER (WHERE length(rtrim(area_name)) > 200) AS BIGINT) FROM long
UNION ALL SELECT 'staging', 'width:period_name', CAST(count(*) FILTER (WHERE length(rtrim(period_name)) > 50) AS BIGINT) FROM long
UNION ALL SELECT 'staging', 'width:element_name', CAST(count(*) FILTER (WHERE length(rtrim(element_name)) > 100) AS BIGINT) FROM long
UNION ALL SELECT 'staging', 'width:unit', CAST(count(*) FILTER (WHERE length(rtrim(unit)) > 20) AS BIGINT) FROM long
UNION ALL SELECT 'staging', 'value_precision',
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND (isnan(value) OR isinf(value) OR value4 IS NULL)) AS BIGINT) FROM long
