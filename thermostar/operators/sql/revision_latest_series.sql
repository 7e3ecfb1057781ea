-- The winning accepted row of each revised series.
SELECT w.m49_code, w.months_code, w.element_code, w.batch_id, timezone('UTC', w.issued_at) AS issued_at,
       timezone('UTC', min(a.received_at)) AS received_at, CAST(count(DISTINCT a.received_at) AS BIGINT) AS deliveries
FROM winners w
JOIN accepted a ON a.m49_code = w.m49_code AND a.months_code = w.months_code AND a.element_code = w.element_code
               AND a.issued_at = w.issued_at AND a.batch_id = w.batch_id
GROUP BY w.m49_code, w.months_code, w.element_code, w.batch_id, w.issued_at
