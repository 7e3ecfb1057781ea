-- Trailing ten-year mean of each country's annual change.
SELECT m49_code, year,
       avg(CAST(value AS DOUBLE)) OVER w AS mean_10y,
       CAST(count(value) OVER w AS BIGINT) AS n_values
FROM annual_change
WHERE area_type = 'country'
WINDOW w AS (PARTITION BY m49_code ORDER BY year RANGE BETWEEN 9 PRECEDING AND CURRENT ROW)
