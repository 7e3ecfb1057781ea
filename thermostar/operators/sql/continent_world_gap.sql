-- Continent minus world annual temperature change.
SELECT c.m49_code, c.area_name AS continent, c.year, c.value AS continent_change, w.value AS world_change,
       CAST(c.value - w.value AS DECIMAL(11, 4)) AS gap
FROM annual_change c
JOIN annual_change w ON w.year = c.year AND w.area_type = 'world'
WHERE c.area_type = 'continent' AND c.value IS NOT NULL AND w.value IS NOT NULL
