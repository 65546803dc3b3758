-- How late and how far out of order each station's observations were loaded.
WITH delayed AS (
    SELECT *, (epoch_us(loaded_at) - epoch_us(measured_at)) / 1e6 AS delay,
           max(measured_at) OVER (
               PARTITION BY station_id ORDER BY epoch_us(loaded_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM raw_readings
    WHERE measured_at IS NOT NULL
)
SELECT station_id, count(*) AS observations, count(*) FILTER (delay > 3600) AS over_one_hour,
       count(*) FILTER (delay > 86400) AS over_one_day,
       count(*) FILTER (loaded_at >= CAST(measured_at AS DATE) + INTERVAL 1 DAY) AS missed_nightly,
       count(*) FILTER (newest_before > measured_at) AS out_of_order, max(delay) AS max_delay_seconds
FROM delayed
GROUP BY station_id
