-- Mean annual change per area and decade.
SELECT m49_code, CAST(floor(year / 10) * 10 AS INTEGER) AS decade, avg(CAST(value AS DOUBLE)) AS mean_change,
       CAST(count(*) AS BIGINT) AS n_values
FROM annual_change
WHERE value IS NOT NULL
GROUP BY m49_code, floor(year / 10)
