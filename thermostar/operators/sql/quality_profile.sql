-- Input, missing, bad-year, extreme and retained counts of the long rows.
SELECT CAST(count(*) AS BIGINT) AS input_rows,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_values,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE value IS NULL) / count(*) END AS null_pct,
       CAST(count(*) FILTER (WHERE year < 1880 OR year > 2200) AS BIGINT) AS bad_year_rows,
       CAST(count(*) FILTER (WHERE year BETWEEN 1880 AND 2200 AND element_name = 'Temperature change'
                              AND value IS NOT NULL AND (value < -20 OR value > 20)) AS BIGINT) AS extreme_values,
       CAST(count(*) FILTER (WHERE year BETWEEN 1880 AND 2200) AS BIGINT) AS retained_rows
FROM labelled
