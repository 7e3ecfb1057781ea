-- Accepted rows that arrived after a newer version of their series.
SELECT r.batch_id, r.m49_code, CAST(r.months_code AS INTEGER) AS months_code, CAST(r.element_code AS BIGINT) AS element_code,
       timezone('UTC', r.issued_at) AS issued_at, timezone('UTC', r.received_at) AS received_at,
       arg_max(s.batch_id, (s.issued_at, s.batch_id)) AS newer_batch_id
FROM accepted_arrivals r
JOIN accepted_arrivals s ON s.m49_code = r.m49_code AND s.months_code = r.months_code AND s.element_code = r.element_code
            AND (s.issued_at > r.issued_at OR (s.issued_at = r.issued_at AND s.batch_id > r.batch_id))
            AND s.received_at < r.received_at
GROUP BY r.batch_id, r.m49_code, r.months_code, r.element_code, r.issued_at, r.received_at
