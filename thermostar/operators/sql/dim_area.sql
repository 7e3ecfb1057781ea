-- The area dimension.
SELECT * FROM dim_area
