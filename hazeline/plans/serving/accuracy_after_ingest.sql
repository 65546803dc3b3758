-- The accuracy of each version over the earlier forecasts and those of the enlarged readings.
WITH enlarged AS MATERIALIZED ${enlarged_readings},
made AS (WITH processed_readings AS (SELECT * FROM enlarged) SELECT * FROM ${prediction_ledger}),
together AS (SELECT * FROM ${rated_predictions} UNION ALL BY NAME SELECT * FROM made)
SELECT station_id, model_version, count(id) AS earlier_rows, count(reading_id) AS new_rows,
       count(pm25_error + pm10_error) AS used_rows, count(*) - used_rows AS skipped_rows,
       sqrt(avg(pm25_error ^ 2 + pm10_error ^ 2) / 2) AS rmse, avg(pm25_error + pm10_error) / 2 AS mae,
       max(predicted_at) AS last_predicted_at
FROM together
GROUP BY station_id, model_version
