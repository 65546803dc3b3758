-- Each station's pm25 by hour of the day.
SELECT station_id, CAST(hour(measured_at) AS INTEGER) AS hour_of_day, count(*) AS readings,
       count(DISTINCT CAST(measured_at AS DATE)) AS day_count, avg(pm25) AS mean_pm25, median(pm25) AS median_pm25,
       max(pm25) AS max_pm25
FROM processed_readings
WHERE isfinite(pm25)
GROUP BY ALL
