-- Feed rows, batches and rejected rows per UTC day of arrival.
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS n_batches,
       CAST(count(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS n_rejected
FROM feed_tagged
GROUP BY CAST(timezone('UTC', received_at) AS DATE)
