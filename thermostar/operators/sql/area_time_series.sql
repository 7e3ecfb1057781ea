-- The world's annual temperature change series.
SELECT year, value FROM star
WHERE m49_code = '''0000001' AND period_code = 30 AND metric_name = 'Temperature change'
