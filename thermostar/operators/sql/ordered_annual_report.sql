-- The annual report with its position by area name and year.
SELECT CAST(rank() OVER (ORDER BY area_name, year) AS BIGINT) AS position, *
FROM (
    SELECT m49_code, area_name, year,
           max(CASE WHEN metric_name = 'Temperature change' THEN value END) AS temperature_change,
           max(CASE WHEN metric_name = 'Standard Deviation' THEN value END) AS std_dev
    FROM star
    WHERE area_type = 'country' AND period_type = 'annual'
    GROUP BY m49_code, area_name, year
)
