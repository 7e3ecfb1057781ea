-- First year each country's annual change exceeded 1.5.
SELECT m49_code, area_name,
       min(year) FILTER (WHERE value > 1.5) AS first_year,
       arg_min(value, year) FILTER (WHERE value > 1.5) AS value
FROM annual_change
WHERE area_type = 'country'
GROUP BY m49_code, area_name
