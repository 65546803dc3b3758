-- The 50 most recently stored forecasts.
SELECT CAST(row_number() OVER (ORDER BY predicted_at DESC NULLS LAST, id DESC) AS INTEGER) AS recency, *
FROM ${rated_predictions}
QUALIFY recency <= 50
