-- The stored forecasts against repeating the previous actual.
WITH usable AS (
    SELECT * FROM ${rated_predictions} WHERE pm25_error + pm10_error IS NOT NULL
),
actuals AS (
    SELECT * FROM usable QUALIFY id = max(id) OVER (PARTITION BY station_id, measured_at)
)
SELECT u.station_id, count(*) AS used_rows, sqrt(avg(u.pm25_error ^ 2 + u.pm10_error ^ 2) / 2) AS model_rmse,
       sqrt(avg((a.pm25_actual - u.pm25_actual) ^ 2 + (a.pm10_actual - u.pm10_actual) ^ 2) / 2) AS baseline_rmse,
       1 - model_rmse / nullif(baseline_rmse, 0) AS skill
FROM usable u ASOF JOIN actuals a ON u.station_id = a.station_id AND u.measured_at > a.measured_at
GROUP BY u.station_id
