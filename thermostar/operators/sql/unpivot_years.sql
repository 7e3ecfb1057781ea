-- Every year column as rows, all years, missing values kept.
SELECT area_code, m49_code, area_name, months_code, period_name, element_code, element_name, unit, year, value
FROM unpivoted
