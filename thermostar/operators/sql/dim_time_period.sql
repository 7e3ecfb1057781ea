-- The period dimension.
SELECT period_key, period_code, period_name, period_type, CAST(month_number AS INTEGER) AS month_number,
       CAST(quarter AS INTEGER) AS quarter
FROM dim_time_period
