-- The pooled errors of each station's model versions.
SELECT station_id, model_version, count(pm25_error + pm10_error) AS used_rows, count(*) - used_rows AS skipped_rows,
       sqrt(avg(pm25_error ^ 2 + pm10_error ^ 2) / 2) AS rmse, avg(pm25_error + pm10_error) / 2 AS mae
FROM ${rated_predictions}
GROUP BY station_id, model_version
