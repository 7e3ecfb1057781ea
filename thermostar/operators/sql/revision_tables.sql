-- Common table expressions of the revision feed, in DuckDB SQL: rejection
-- reasons, accepted rows, per-series winners and the merged long rows.
feed_rows AS (
    SELECT row_number() OVER () AS rid, * FROM temperature_revisions
),
feed_cells AS (
    FROM feed_rows UNPIVOT INCLUDE NULLS (cell FOR ycol IN (COLUMNS('^Y[0-9]+$')))
),
feed_bad AS (
    SELECT rid, bool_or(NOT (cell IS NULL
                             OR cell IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', 'n/a', '#N/A', '<NA>')
                             OR TRY_CAST(cell AS DECIMAL(10, 4)) IS NOT NULL)) AS bad
    FROM feed_cells GROUP BY rid
),
feed_tagged AS (
    SELECT f.*,
           CASE WHEN f.m49_code IS NULL OR trim(f.m49_code, E' \t\n\r\x0b\x0c ') = '' THEN 'missing_m49'
                WHEN f.area IS NULL OR trim(f.area, E' \t\n\r\x0b\x0c ') = '' THEN 'missing_area'
                WHEN (SELECT p.period_type FROM period_map p
                      WHERE p.period_name = trim(f.months, E' \t\n\r\x0b\x0c ')) IS NULL THEN 'unknown_period'
                WHEN f.element IS NULL THEN 'missing_element'
                WHEN b.bad THEN 'bad_value' END AS reason
    FROM feed_rows f JOIN feed_bad b ON b.rid = f.rid
),
accepted AS (
    SELECT * EXCLUDE (rid, reason) FROM feed_tagged WHERE reason IS NULL
),
accepted_arrivals AS (
    SELECT DISTINCT m49_code, months_code, element_code, batch_id, issued_at, received_at FROM accepted
),
accepted_values AS (
    SELECT *, list_transform([*COLUMNS('^Y(18[89]|19|20|21|2200)')],
        lambda c: coalesce(TRY_CAST(c AS DECIMAL(10, 4)), -1000000)) AS ordered_values
    FROM accepted
),
winners AS (
    SELECT * EXCLUDE (rn, received_at, ordered_values) FROM (
        SELECT *, row_number() OVER (PARTITION BY m49_code, months_code, element_code
                                     ORDER BY issued_at DESC, batch_id DESC, received_at DESC, ordered_values DESC) AS rn
        FROM accepted_values)
    WHERE rn = 1
),
winner_cells AS (
    SELECT m49_code, months_code, element_code, batch_id, issued_at, area_code, area, months, element, unit,
           CAST(substr(ycol, 2) AS INTEGER) AS year,
           CASE WHEN cell IS NULL OR cell IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', 'n/a', '#N/A', '<NA>')
                THEN NULL ELSE TRY_CAST(cell AS DECIMAL(10, 4)) END AS value
    FROM winners UNPIVOT INCLUDE NULLS (cell FOR ycol IN (COLUMNS('^Y[0-9]+$')))
),
merged AS (
    SELECT m49_code, CAST(months_code AS INTEGER) AS months_code, CAST(element_code AS BIGINT) AS element_code,
           year, value, batch_id, area, months, element
    FROM winner_cells WHERE year BETWEEN 1880 AND 2200
    UNION ALL
    SELECT u.m49_code, u.months_code, u.element_code, u.year, u.value4, CAST(NULL AS BIGINT), u.area_name,
           u.period_name, u.element_name
    FROM unpivoted u
    WHERE u.year BETWEEN 1880 AND 2200
      AND NOT EXISTS (SELECT 1 FROM winners w WHERE w.m49_code = u.m49_code AND w.months_code = u.months_code
                      AND w.element_code = u.element_code)
),
revised_names AS (
    SELECT coalesce(f.area, o.area) AS area_name, coalesce(f.m49_code, o.m49_code) AS m49_code
    FROM (SELECT m49_code, max(area) AS area FROM temperature_wide GROUP BY m49_code) o
    FULL OUTER JOIN (SELECT m49_code, arg_max(area, (issued_at, batch_id, received_at)) AS area FROM accepted GROUP BY m49_code) f
      ON f.m49_code = o.m49_code
),
revised_star AS (
    SELECT m.m49_code, n.area_name,
           CASE WHEN n.area_name IS NULL THEN NULL
                WHEN trim(n.area_name, E' \t\n\r\x0b\x0c ') = 'World' THEN 'world'
                WHEN trim(n.area_name, E' \t\n\r\x0b\x0c ') IN ('Africa', 'Americas', 'Asia', 'Europe', 'Oceania') THEN 'continent'
                WHEN trim(n.area_name, E' \t\n\r\x0b\x0c ') IN (SELECT subregion FROM subregion_map) THEN 'subregion'
                ELSE 'country' END AS area_type,
           (SELECT p.period_type FROM period_map p
            WHERE p.period_name = trim(m.months, E' \t\n\r\x0b\x0c ')) AS period_type,
           m.element AS metric_name, m.year, m.value
    FROM merged m LEFT JOIN revised_names n ON n.m49_code = m.m49_code
)
