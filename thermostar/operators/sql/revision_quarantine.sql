-- Distinct rejected feed rows with their first reason.
SELECT batch_id, timezone('UTC', received_at) AS received_at, m49_code, area, months_code, months, element_code, reason
FROM (SELECT DISTINCT * EXCLUDE (rid) FROM feed_tagged WHERE reason IS NOT NULL)
