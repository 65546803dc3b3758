-- The index of the 24 hours that end with each hour that has readings.
WITH hours AS (
    SELECT DISTINCT station_id, date_trunc('hour', measured_at) AS hour_start FROM processed_readings
),
totals AS (
    SELECT station_id, hour_start, measure, count(*) AS readings,
           sum(CAST(CAST(value AS VARCHAR) AS DECIMAL(24, 12))) AS total, count(value) AS counted
    FROM hours JOIN ${reading_values} measured USING (station_id)
    WHERE measure IN ('pm25', 'pm10')
      AND measured_at >= hour_start - INTERVAL 23 HOUR AND measured_at < hour_start + INTERVAL 1 HOUR
    GROUP BY ALL
),
concentrations AS (
    SELECT station_id, hour_start, readings, max(mean) FILTER (measure = 'pm25') AS mean_pm25,
           max(mean) FILTER (measure = 'pm10') AS mean_pm10, mean_pm25 AS fine, mean_pm10 AS coarse
    FROM ${rounded_means}
    GROUP BY station_id, hour_start, readings
)
SELECT * EXCLUDE (pm25_index, pm10_index, aqi_partial) FROM ${banded_indices}
