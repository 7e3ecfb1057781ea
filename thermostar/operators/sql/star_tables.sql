-- Common table expressions of the warehouse over the wide file, in DuckDB SQL:
-- unpivoted cells, classified long rows, staging, dimensions, fact and star rows.
-- Vocabulary values: 'World'; the 5 continents; the 22 subregions with their
-- continent; the 12 months; the season spellings and their quarter.
subregion_map(subregion, continent) AS (
    VALUES ('Eastern Africa', 'Africa'), ('Middle Africa', 'Africa'), ('Northern Africa', 'Africa'),
           ('Southern Africa', 'Africa'), ('Western Africa', 'Africa'),
           ('Caribbean', 'Americas'), ('Central America', 'Americas'), ('South America', 'Americas'),
           ('Northern America', 'Americas'),
           ('Central Asia', 'Asia'), ('Eastern Asia', 'Asia'), ('South-eastern Asia', 'Asia'),
           ('Southern Asia', 'Asia'), ('Western Asia', 'Asia'),
           ('Eastern Europe', 'Europe'), ('Northern Europe', 'Europe'), ('Southern Europe', 'Europe'),
           ('Western Europe', 'Europe'),
           ('Australia and New Zealand', 'Oceania'), ('Melanesia', 'Oceania'), ('Micronesia', 'Oceania'),
           ('Polynesia', 'Oceania')
),
period_map(period_name, period_type, month_number, quarter) AS (
    VALUES ('January', 'month', 1, NULL), ('February', 'month', 2, NULL), ('March', 'month', 3, NULL),
           ('April', 'month', 4, NULL), ('May', 'month', 5, NULL), ('June', 'month', 6, NULL),
           ('July', 'month', 7, NULL), ('August', 'month', 8, NULL), ('September', 'month', 9, NULL),
           ('October', 'month', 10, NULL), ('November', 'month', 11, NULL), ('December', 'month', 12, NULL),
           ('December-January-February', 'season', NULL, 1), ('Dec–Jan–Feb', 'season', NULL, 1),
           ('March-April-May', 'season', NULL, 2), ('Mar–Apr–May', 'season', NULL, 2),
           ('June-July-August', 'season', NULL, 3), ('Jun–Jul–Aug', 'season', NULL, 3),
           ('September-October-November', 'season', NULL, 4), ('Sep–Oct–Nov', 'season', NULL, 4),
           ('Meteorological year', 'annual', NULL, NULL)
),
raw_cells AS (
    SELECT CAST(area_code AS BIGINT) AS area_code, m49_code, area AS area_name,
           CAST(months_code AS INTEGER) AS months_code, months AS period_name,
           CAST(element_code AS BIGINT) AS element_code, element AS element_name, unit,
           CAST(substr(ycol, 2) AS INTEGER) AS year,
           CASE WHEN cell IS NULL OR cell IN ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL', 'None', 'n/a', '#N/A', '<NA>')
                THEN NULL ELSE cell END AS cell
    FROM temperature_wide UNPIVOT INCLUDE NULLS (cell FOR ycol IN (COLUMNS('^Y[0-9]+$')))
),
unpivoted AS (
    SELECT *, CAST(cell AS DOUBLE) AS value, TRY_CAST(cell AS DECIMAL(10, 4)) AS value4 FROM raw_cells
),
labelled AS (
    SELECT u.*,
           CASE WHEN u.area_name IS NULL THEN NULL
                WHEN trim(u.area_name, E' \t\n\r\x0b\x0c ') = 'World' THEN 'world'
                WHEN trim(u.area_name, E' \t\n\r\x0b\x0c ') IN ('Africa', 'Americas', 'Asia', 'Europe', 'Oceania') THEN 'continent'
                WHEN trim(u.area_name, E' \t\n\r\x0b\x0c ') IN (SELECT subregion FROM subregion_map) THEN 'subregion'
                ELSE 'country' END AS area_type,
           (SELECT p.period_type FROM period_map p
            WHERE p.period_name = trim(u.period_name, E' \t\n\r\x0b\x0c ')) AS period_type,
           (SELECT p.month_number FROM period_map p WHERE p.period_name = u.period_name) AS month_number,
           (SELECT p.quarter FROM period_map p WHERE p.period_name = u.period_name) AS quarter
    FROM unpivoted u
),
long AS (
    SELECT area_code, m49_code, area_name, months_code, period_name, element_code, element_name, unit,
           value, year, area_type, period_type, CAST(month_number AS INTEGER) AS month_number,
           CAST(quarter AS INTEGER) AS quarter, value4
    FROM labelled WHERE year BETWEEN 1880 AND 2200
),
staging AS (
    SELECT CAST(row_number() OVER (ORDER BY year, area_code, m49_code, months_code, element_code) AS BIGINT) AS id,
           area_code, m49_code, area_name, months_code, period_name, element_code, element_name, unit, year,
           value4 AS value
    FROM long
),
area_rows AS (
    SELECT CAST(row_number() OVER (ORDER BY area_code, m49_code, area_name, area_type) AS INTEGER) AS area_key, *
    FROM (SELECT DISTINCT area_code, m49_code, area_name, area_type FROM long)
),
dim_area AS (
    SELECT a.area_key, a.area_code, a.m49_code, a.area_name, a.area_type,
           CAST(CASE WHEN a.area_type = 'continent' THEN (SELECT w.area_key FROM area_rows w WHERE w.area_type = 'world')
                     WHEN a.area_type = 'subregion' THEN c.area_key END AS INTEGER) AS parent_area_key
    FROM area_rows a
    LEFT JOIN subregion_map sm ON a.area_type = 'subregion' AND sm.subregion = a.area_name
    LEFT JOIN area_rows c ON c.area_type = 'continent' AND c.area_name = sm.continent
),
dim_time_period AS (
    SELECT CAST(row_number() OVER (ORDER BY period_code, period_name) AS INTEGER) AS period_key, *
    FROM (SELECT DISTINCT months_code AS period_code, period_name, period_type, month_number, quarter FROM long)
),
dim_metric AS (
    SELECT CAST(row_number() OVER (ORDER BY metric_code, metric_name, unit) AS INTEGER) AS metric_key, *
    FROM (SELECT DISTINCT element_code AS metric_code, element_name AS metric_name, unit FROM long)
),
fact AS (
    SELECT CAST(row_number() OVER (ORDER BY s.year, a.area_key, p.period_key, m.metric_key) AS BIGINT) AS fact_id,
           a.area_key, p.period_key, m.metric_key, s.year, s.value
    FROM staging s
    JOIN dim_area a ON a.m49_code = s.m49_code
    JOIN dim_time_period p ON p.period_code = s.months_code
    JOIN dim_metric m ON m.metric_code = s.element_code
),
star AS (
    SELECT a.m49_code, a.area_name, a.area_type, p.period_code, p.period_name, p.period_type,
           m.metric_code, m.metric_name, f.year, f.value
    FROM fact f
    JOIN dim_area a ON a.area_key = f.area_key
    JOIN dim_time_period p ON p.period_key = f.period_key
    JOIN dim_metric m ON m.metric_key = f.metric_key
),
annual_change AS (
    SELECT * FROM star WHERE period_type = 'annual' AND metric_name = 'Temperature change'
)
