-- Least-squares trend of annual change per decade, per country.
SELECT m49_code, area_name,
       CASE WHEN count(*) >= 2 THEN 10 * regr_slope(CAST(value AS DOUBLE), CAST(year AS DOUBLE)) END AS trend_per_decade,
       CAST(count(*) AS BIGINT) AS n_years, min(year) AS first_year, max(year) AS last_year
FROM annual_change
WHERE area_type = 'country' AND value IS NOT NULL
GROUP BY m49_code, area_name
