-- Country annual report after applying the feed.
SELECT m49_code, area_name, year,
       max(CASE WHEN metric_name = 'Temperature change' THEN value END) AS temperature_change,
       max(CASE WHEN metric_name = 'Standard Deviation' THEN value END) AS std_dev
FROM revised_star
WHERE area_type = 'country' AND period_type = 'annual'
GROUP BY m49_code, area_name, year
