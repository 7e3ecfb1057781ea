-- Non-null foreign keys with no matching dimension row.
SELECT 'fact' AS table_name, 'area_key' AS rule,
       CAST(count(*) FILTER (WHERE area_key IS NOT NULL AND area_key NOT IN (SELECT area_key FROM dim_area)) AS BIGINT) AS violations
FROM fact
UNION ALL SELECT 'fact', 'period_key',
       CAST(count(*) FILTER (WHERE period_key IS NOT NULL AND period_key NOT IN (SELECT period_key FROM dim_time_period)) AS BIGINT) FROM fact
UNION ALL SELECT 'fact', 'metric_key',
       CAST(count(*) FILTER (WHERE metric_key IS NOT NULL AND metric_key NOT IN (SELECT metric_key FROM dim_metric)) AS BIGINT) FROM fact
UNION ALL SELECT 'dim_area', 'parent_area_key',
       CAST(count(*) FILTER (WHERE parent_area_key IS NOT NULL AND parent_area_key NOT IN (SELECT area_key FROM dim_area)) AS BIGINT)
FROM dim_area
