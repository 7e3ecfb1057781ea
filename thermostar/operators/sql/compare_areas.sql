-- The world and the continents against the world, year by year.
SELECT a.m49_code, a.area_name, a.year, a.value,
       CAST(a.value - f.value AS DECIMAL(11, 4)) AS diff_from_first
FROM annual_change a
LEFT JOIN (SELECT year, value FROM annual_change WHERE m49_code = '''0000001') f ON f.year = a.year
WHERE a.m49_code IN ('''0000001', '''0000011', '''0000012', '''0000013', '''0000014', '''0000015')
