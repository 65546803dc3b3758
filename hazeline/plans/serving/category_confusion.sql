-- The category that was forecast against the one that occurred.
SELECT category AS actual_category, aqi_category AS predicted_category, count(*) AS forecasts,
       count(DISTINCT station_id) AS stations, count(*) / sum(count(*)) OVER (PARTITION BY category) AS share_of_actual
FROM ${rated_predictions} rated JOIN ${index_bands} bands ON greatest(aqi_actual, 0) BETWEEN bottom AND top
WHERE aqi_predicted IS NOT NULL AND aqi_actual IS NOT NULL
GROUP BY category, aqi_category
