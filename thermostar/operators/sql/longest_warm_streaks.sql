-- Longest run of warm months per area.
, months AS (
  SELECT m49_code, max(area_name) AS area_name, year * 12 + period_code - 1 AS month, max(value) AS value
  FROM star WHERE period_type = 'month' AND metric_name = 'Temperature change'
  GROUP BY m49_code, year * 12 + period_code - 1
), streaks AS (
  SELECT m49_code, count(*) AS n, max(month) AS last
  FROM (SELECT *, month - row_number() OVER (PARTITION BY m49_code ORDER BY month) AS streak FROM months WHERE value > 0)
  GROUP BY m49_code, streak
), longest AS (
  SELECT m49_code, n, last FROM streaks QUALIFY row_number() OVER (PARTITION BY m49_code ORDER BY n DESC, last DESC) = 1
)
SELECT a.m49_code, a.area_name, coalesce(l.n, 0) AS n_months,
       make_date(CAST((l.last - l.n + 1) // 12 AS INT), CAST((l.last - l.n + 1) % 12 + 1 AS INT), 1) AS first_month,
       make_date(CAST(l.last // 12 AS INT), CAST(l.last % 12 + 1 AS INT), 1) AS last_month
FROM (SELECT m49_code, max(area_name) AS area_name FROM months GROUP BY m49_code) a LEFT JOIN longest l USING (m49_code)
