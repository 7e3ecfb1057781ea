-- Distinct periods with type, month number and quarter.
SELECT DISTINCT months_code, period_name, period_type, CAST(month_number AS INTEGER) AS month_number,
       CAST(quarter AS INTEGER) AS quarter
FROM labelled
