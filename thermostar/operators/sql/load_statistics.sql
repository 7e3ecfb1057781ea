-- Row counts of the tables of a load.
SELECT 'Staging' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM staging
UNION ALL SELECT 'Areas', CAST(count(*) AS BIGINT) FROM dim_area
UNION ALL SELECT 'Time Periods', CAST(count(*) AS BIGINT) FROM dim_time_period
UNION ALL SELECT 'Metrics', CAST(count(*) AS BIGINT) FROM dim_metric
UNION ALL SELECT 'Facts', CAST(count(*) AS BIGINT) FROM fact
