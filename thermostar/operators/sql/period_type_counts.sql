-- Long rows per period type, all years.
SELECT period_type, CAST(count(*) AS BIGINT) AS row_count FROM labelled GROUP BY period_type
