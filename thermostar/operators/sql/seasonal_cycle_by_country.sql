-- Mean change per country and season over 1991-2020.
SELECT s.m49_code, s.period_code, s.period_name AS season, CAST(p.quarter AS INTEGER) AS quarter,
       avg(CAST(s.value AS DOUBLE)) AS mean_change, CAST(count(*) AS BIGINT) AS n_values
FROM star s JOIN dim_time_period p ON p.period_code = s.period_code
WHERE s.area_type = 'country' AND s.period_type = 'season' AND s.metric_name = 'Temperature change'
  AND s.value IS NOT NULL AND s.year BETWEEN 1991 AND 2020
GROUP BY s.m49_code, s.period_code, s.period_name, p.quarter
