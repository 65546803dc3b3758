-- The mean of every parameter per station and day.
WITH totals AS (
    SELECT station_id, CAST(measured_at AS DATE) AS date, parameter, count(*) AS observations,
           sum(CAST(CAST(value AS VARCHAR) AS DECIMAL(24, 12))) AS total, count(value) AS counted
    FROM ${named_observations}
    GROUP BY ALL
)
SELECT station_id, date, parameter, observations, mean AS mean_value FROM ${rounded_means}
