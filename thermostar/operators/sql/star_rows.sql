-- Facts joined to their dimensions.
SELECT * FROM star
