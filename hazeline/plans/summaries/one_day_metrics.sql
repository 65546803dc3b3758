-- The daily metrics of a single date.
SELECT * FROM ${daily_metrics} WHERE date = DATE '2025-03-27'
