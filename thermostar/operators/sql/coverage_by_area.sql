-- Rows, values and first and last year with data per area and metric.
SELECT m49_code, metric_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(value) AS BIGINT) AS n_values,
       min(year) FILTER (WHERE value IS NOT NULL) AS first_year,
       max(year) FILTER (WHERE value IS NOT NULL) AS last_year
FROM star
GROUP BY m49_code, metric_name
