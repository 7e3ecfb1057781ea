-- Temperature change values strictly beyond +-20.
SELECT m49_code, area_name, months_code, period_name, year, value
FROM long
WHERE element_name = 'Temperature change' AND value IS NOT NULL AND (value < -20 OR value > 20)
