-- The pooled forecast errors in six-hour windows that start every hour.
SELECT station_id, date_trunc('hour', measured_at) - to_hours(age) AS window_start, count(*) AS used_rows,
       sqrt(avg(pm25_error ^ 2 + pm10_error ^ 2) / 2) AS rmse, avg(pm25_error + pm10_error) / 2 AS mae
FROM (SELECT *, unnest(range(6)) AS age FROM ${rated_predictions} WHERE pm25_error + pm10_error IS NOT NULL)
GROUP BY ALL
