-- The first five extreme values.
SELECT CAST(position AS INTEGER) AS position, area_name, year, value FROM (
    SELECT row_number() OVER (ORDER BY year, area_code, m49_code, months_code) AS position, area_name, year, value
    FROM long
    WHERE element_name = 'Temperature change' AND value IS NOT NULL AND (value < -20 OR value > 20)
) WHERE position <= 5
