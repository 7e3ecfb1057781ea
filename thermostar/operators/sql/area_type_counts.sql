-- Long rows per area type, all years.
SELECT area_type, CAST(count(*) AS BIGINT) AS row_count FROM labelled GROUP BY area_type
