-- Rows per day of issue, up to the arrival that closes the day and after it.
, issue_days AS (
  SELECT DISTINCT CAST(issued_at AT TIME ZONE 'UTC' AS DATE) AS day FROM temperature_revisions
), closings AS (
  SELECT d.day, min(r.received_at) AS closed_at
  FROM issue_days d LEFT JOIN temperature_revisions r ON CAST(r.issued_at AT TIME ZONE 'UTC' AS DATE) >= d.day + INTERVAL 8 DAY
  GROUP BY d.day
)
SELECT c.day, c.closed_at,
       count(*) FILTER (WHERE c.closed_at IS NULL OR r.received_at <= c.closed_at) AS n_rows,
       count(*) FILTER (WHERE r.received_at > c.closed_at) AS n_late
FROM closings c JOIN temperature_revisions r ON CAST(r.issued_at AT TIME ZONE 'UTC' AS DATE) = c.day
GROUP BY c.day, c.closed_at
