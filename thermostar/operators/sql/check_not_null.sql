-- Nulls in the required columns of staging, dimensions and fact.
FROM (
    SELECT 'staging' AS table_name, * FROM (
        SELECT count(*) FILTER (WHERE id IS NULL) AS "not_null:id",
               count(*) FILTER (WHERE area_code IS NULL) AS "not_null:area_code",
               count(*) FILTER (WHERE m49_code IS NULL) AS "not_null:m49_code",
               count(*) FILTER (WHERE area_name IS NULL) AS "not_null:area_name",
               count(*) FILTER (WHERE months_code IS NULL) AS "not_null:months_code",
               count(*) FILTER (WHERE period_name IS NULL) AS "not_null:period_name",
               count(*) FILTER (WHERE element_code IS NULL) AS "not_null:element_code",
               count(*) FILTER (WHERE element_name IS NULL) AS "not_null:element_name",
               count(*) FILTER (WHERE unit IS NULL) AS "not_null:unit",
               count(*) FILTER (WHERE year IS NULL) AS "not_null:year"
        FROM staging)
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL
FROM (
    SELECT 'dim_area' AS table_name, * FROM (
        SELECT count(*) FILTER (WHERE area_key IS NULL) AS "not_null:area_key",
               count(*) FILTER (WHERE area_code IS NULL) AS "not_null:area_code",
               count(*) FILTER (WHERE m49_code IS NULL) AS "not_null:m49_code",
               count(*) FILTER (WHERE area_name IS NULL) AS "not_null:area_name",
               count(*) FILTER (WHERE area_type IS NULL) AS "not_null:area_type"
        FROM dim_area)
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL
FROM (
    SELECT 'dim_time_period' AS table_name, * FROM (
        SELECT count(*) FILTER (WHERE period_key IS NULL) AS "not_null:period_key",
               count(*) FILTER (WHERE period_code IS NULL) AS "not_null:period_code",
               count(*) FILTER (WHERE period_name IS NULL) AS "not_null:period_name",
               count(*) FILTER (WHERE period_type IS NULL) AS "not_null:period_type"
        FROM dim_time_period)
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL
FROM (
    SELECT 'dim_metric' AS table_name, * FROM (
        SELECT count(*) FILTER (WHERE metric_key IS NULL) AS "not_null:metric_key",
               count(*) FILTER (WHERE metric_code IS NULL) AS "not_null:metric_code",
               count(*) FILTER (WHERE metric_name IS NULL) AS "not_null:metric_name",
               count(*) FILTER (WHERE unit IS NULL) AS "not_null:unit"
        FROM dim_metric)
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name))))
UNION ALL
FROM (
    SELECT 'fact' AS table_name, * FROM (
        SELECT count(*) FILTER (WHERE fact_id IS NULL) AS "not_null:fact_id",
               count(*) FILTER (WHERE area_key IS NULL) AS "not_null:area_key",
               count(*) FILTER (WHERE period_key IS NULL) AS "not_null:period_key",
               count(*) FILTER (WHERE metric_key IS NULL) AS "not_null:metric_key",
               count(*) FILTER (WHERE year IS NULL) AS "not_null:year"
        FROM fact)
) UNPIVOT (violations FOR rule IN (COLUMNS(* EXCLUDE (table_name))))
