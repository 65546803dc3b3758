-- The errors and indices of every stored forecast.
SELECT id, station_id, pm25_error, pm10_error, aqi_predicted, aqi_actual, aqi_category FROM ${rated_predictions}
