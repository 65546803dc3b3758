-- The errors and ratio indices of each row of `forecasts`, which the enclosing statement defines.
SELECT *, abs(pm25_predicted - pm25_actual) AS pm25_error, abs(pm10_predicted - pm10_actual) AS pm10_error,
       CASE WHEN pm25_predicted + pm10_predicted IS NOT NULL THEN TRY_CAST(
           least(greatest(trunc(pm25_predicted / 35 * 100), trunc(pm10_predicted / 75 * 100)), 500) AS INTEGER
       ) END AS aqi_predicted,
       CASE WHEN pm25_actual + pm10_actual IS NOT NULL THEN TRY_CAST(
           least(greatest(trunc(pm25_actual / 35 * 100), trunc(pm10_actual / 75 * 100)), 500) AS INTEGER
       ) END AS aqi_actual,
       CASE WHEN aqi_predicted <= 50 THEN 'Good'
            WHEN aqi_predicted <= 100 THEN 'Moderate'
            WHEN aqi_predicted <= 150 THEN 'Unhealthy for Sensitive Groups'
            WHEN aqi_predicted <= 200 THEN 'Unhealthy'
            WHEN aqi_predicted <= 300 THEN 'Very Unhealthy'
            WHEN aqi_predicted > 300 THEN 'Hazardous' END AS aqi_category
FROM forecasts
