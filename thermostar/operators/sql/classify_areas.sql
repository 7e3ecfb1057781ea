-- Distinct areas with their type.
SELECT DISTINCT area_code, m49_code, area_name, area_type FROM labelled
