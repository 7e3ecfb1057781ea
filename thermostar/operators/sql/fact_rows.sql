-- The fact table.
SELECT fact_id, area_key, period_key, metric_key, year, value FROM fact
