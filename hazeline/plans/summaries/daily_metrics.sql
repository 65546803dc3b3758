-- The means and the index of each station and day.
WITH totals AS (
    SELECT station_id, CAST(measured_at AS DATE) AS date, measure,
           sum(CAST(CAST(value AS VARCHAR) AS DECIMAL(24, 12))) AS total, count(value) AS counted
    FROM ${named_observations}
    GROUP BY ALL
),
concentrations AS (
    SELECT station_id, date,
           max(mean) FILTER (measure = 'pm25') AS avg_pm25, max(mean) FILTER (measure = 'pm10') AS avg_pm10,
           max(mean) FILTER (measure = 'pm1') AS avg_pm1, max(mean) FILTER (measure = 'pm003') AS avg_pm03,
           max(mean) FILTER (measure = 'temperature') AS avg_temp, max(mean) FILTER (measure = 'rh') AS avg_rh,
           avg_pm25 AS fine, avg_pm10 AS coarse
    FROM ${rounded_means}
    GROUP BY station_id, date
)
SELECT * EXCLUDE (pm25_index, pm10_index) FROM ${banded_indices}
