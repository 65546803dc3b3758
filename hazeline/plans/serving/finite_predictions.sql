-- The stored forecasts with NaN and the infinities as null.
SELECT id, station_id, predicted_at, measured_at,
       CASE WHEN isfinite(pm25_predicted) THEN pm25_predicted END AS pm25_predicted,
       CASE WHEN isfinite(pm10_predicted) THEN pm10_predicted END AS pm10_predicted,
       CASE WHEN isfinite(pm25_actual) THEN pm25_actual END AS pm25_actual,
       CASE WHEN isfinite(pm10_actual) THEN pm10_actual END AS pm10_actual,
       model_version
FROM predictions
