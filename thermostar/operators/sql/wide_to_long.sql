-- Classified long rows of the valid years.
SELECT area_code, m49_code, area_name, months_code, period_name, element_code, element_name, unit, value, year,
       area_type, period_type, month_number, quarter
FROM long
