-- Values outside the allowed ranges and label sets; NULL passes.
SELECT 'staging' AS table_name, 'year_range' AS rule,
       CAST(count(*) FILTER (WHERE year NOT BETWEEN 1880 AND 2200) AS BIGINT) AS violations FROM staging
UNION ALL SELECT 'fact', 'year_range', CAST(count(*) FILTER (WHERE year NOT BETWEEN 1880 AND 2200) AS BIGINT) FROM fact
UNION ALL SELECT 'dim_area', 'area_type',
       CAST(count(*) FILTER (WHERE area_type NOT IN ('world', 'continent', 'subregion', 'country')) AS BIGINT) FROM dim_area
UNION ALL SELECT 'dim_time_period', 'period_type',
       CAST(count(*) FILTER (WHERE period_type NOT IN ('month', 'season', 'annual')) AS BIGINT) FROM dim_time_period
UNION ALL SELECT 'dim_time_period', 'month_number',
       CAST(count(*) FILTER (WHERE month_number NOT BETWEEN 1 AND 12) AS BIGINT) FROM dim_time_period
UNION ALL SELECT 'dim_time_period', 'quarter',
       CAST(count(*) FILTER (WHERE quarter NOT BETWEEN 1 AND 4) AS BIGINT) FROM dim_time_period
