-- Change of each country's annual value from the year before.
SELECT a.m49_code, a.year, a.value, p.value AS previous_value,
       CAST(a.value - p.value AS DECIMAL(11, 4)) AS change
FROM annual_change a
LEFT JOIN annual_change p ON p.m49_code = a.m49_code AND p.year = a.year - 1
WHERE a.area_type = 'country'
