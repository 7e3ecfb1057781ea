-- Continent warming report after applying the feed.
SELECT area_name AS continent, year,
       CAST(CAST(avg(value) AS VARCHAR) AS DECIMAL(14, 8)) AS avg_temp_change,
       min(value) AS min_temp_change, max(value) AS max_temp_change,
       CAST(count(*) AS BIGINT) AS measurement_count, stddev_samp(CAST(value AS DOUBLE)) AS temp_variability
FROM revised_star
WHERE area_type = 'continent' AND period_type = 'annual' AND metric_name = 'Temperature change'
  AND value IS NOT NULL
GROUP BY area_name, year
