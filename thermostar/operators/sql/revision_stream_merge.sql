-- The fact after applying the feed: one row per series and valid year.
SELECT m49_code, months_code, element_code, year, value, batch_id FROM merged
