-- Key values occurring more than once, including the fact grain.
SELECT 'staging' AS table_name, 'id' AS rule,
       CAST((SELECT count(*) FROM (SELECT id FROM staging GROUP BY id HAVING count(*) > 1)) AS BIGINT) AS violations
UNION ALL SELECT 'dim_area', 'area_key', (SELECT count(*) FROM (SELECT area_key FROM dim_area GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_area', 'm49_code', (SELECT count(*) FROM (SELECT m49_code FROM dim_area GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_time_period', 'period_key', (SELECT count(*) FROM (SELECT period_key FROM dim_time_period GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_time_period', 'period_code', (SELECT count(*) FROM (SELECT period_code FROM dim_time_period GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_time_period', 'period_name', (SELECT count(*) FROM (SELECT period_name FROM dim_time_period GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_metric', 'metric_key', (SELECT count(*) FROM (SELECT metric_key FROM dim_metric GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_metric', 'metric_code', (SELECT count(*) FROM (SELECT metric_code FROM dim_metric GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_metric', 'metric_name', (SELECT count(*) FROM (SELECT metric_name FROM dim_metric GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact', 'fact_id', (SELECT count(*) FROM (SELECT fact_id FROM fact GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'fact', 'grain', (SELECT count(*) FROM (SELECT area_key, period_key, metric_key, year FROM fact
                                                         GROUP BY ALL HAVING count(*) > 1))
