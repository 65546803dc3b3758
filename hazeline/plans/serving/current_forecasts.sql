-- Each station's forecast of its next reading.
WITH forecasts AS (
    SELECT *, 0e0 AS pm25_actual, 0e0 AS pm10_actual FROM ${recursive_forecasts} WHERE step = 1
)
SELECT station_id, predicted_at, model_version, pm25_predicted, pm10_predicted, aqi_predicted, aqi_category
FROM ${rated_forecasts}
