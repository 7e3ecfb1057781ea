-- The metric dimension.
SELECT metric_key, metric_code, metric_name, unit FROM dim_metric
