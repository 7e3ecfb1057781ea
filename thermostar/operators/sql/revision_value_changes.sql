-- Series-year values changed by the feed.
SELECT m.m49_code, m.months_code, m.element_code, m.year, s.value AS old_value, m.value AS new_value, m.batch_id
FROM merged m
LEFT JOIN staging s ON s.m49_code = m.m49_code AND s.months_code = m.months_code
                   AND s.element_code = m.element_code AND s.year = m.year
WHERE m.batch_id IS NOT NULL AND s.value IS DISTINCT FROM m.value
