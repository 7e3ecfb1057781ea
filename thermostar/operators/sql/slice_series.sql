-- Country annual temperature change values of 1991-2020.
SELECT m49_code, area_name, year, value
FROM star
WHERE area_type = 'country' AND period_type = 'annual' AND metric_name = 'Temperature change'
  AND year BETWEEN 1991 AND 2020 AND value IS NOT NULL
