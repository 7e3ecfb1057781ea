-- Distinct areas with the name of their parent.
SELECT DISTINCT l.area_code, l.m49_code, l.area_name, l.area_type,
       CASE WHEN l.area_type = 'continent' THEN 'World'
            WHEN l.area_type = 'subregion' THEN sm.continent END AS parent_name
FROM labelled l LEFT JOIN subregion_map sm ON sm.subregion = l.area_name
