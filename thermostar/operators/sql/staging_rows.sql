-- Staging rows with dense ids.
SELECT * FROM staging
