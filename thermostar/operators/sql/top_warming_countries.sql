-- Top ten countries by mean annual change 2015-2024.
SELECT CAST(rank AS INTEGER) AS rank, m49_code, area_name, mean_change, years_with_data FROM (
    SELECT row_number() OVER (ORDER BY mean_change DESC, m49_code) AS rank, *
    FROM (SELECT m49_code, area_name, avg(CAST(value AS DOUBLE)) AS mean_change,
                 CAST(count(*) AS BIGINT) AS years_with_data
          FROM annual_change
          WHERE area_type = 'country' AND value IS NOT NULL AND year BETWEEN 2015 AND 2024
          GROUP BY m49_code, area_name)
) WHERE rank <= 10
