-- Every area with its parent's code and name.
SELECT a.m49_code, a.area_code, a.area_name, a.area_type, p.m49_code AS parent_m49_code, p.area_name AS parent_name
FROM dim_area a LEFT JOIN dim_area p ON p.area_key = a.parent_area_key
