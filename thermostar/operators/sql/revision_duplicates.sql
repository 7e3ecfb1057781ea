-- Batches whose rows arrived more than once.
SELECT r.batch_id, r.n_rows, d.n_distinct, c.n_content FROM
    (SELECT batch_id, CAST(count(*) AS BIGINT) AS n_rows FROM temperature_revisions GROUP BY batch_id) r
    JOIN (SELECT batch_id, CAST(count(*) AS BIGINT) AS n_distinct
          FROM (SELECT DISTINCT * FROM temperature_revisions) GROUP BY batch_id) d ON d.batch_id IS NOT DISTINCT FROM r.batch_id
    JOIN (SELECT batch_id, CAST(count(*) AS BIGINT) AS n_content
          FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM temperature_revisions) GROUP BY batch_id) c
      ON c.batch_id IS NOT DISTINCT FROM r.batch_id
WHERE r.n_rows > c.n_content
