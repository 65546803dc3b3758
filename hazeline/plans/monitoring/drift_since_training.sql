-- The values after each station's last training against those up to it.
WITH aged AS (
    SELECT station_id, measure, value, measured_at > mark AS is_new
    FROM ${reading_values} measured
    JOIN (SELECT station_id, max(trained_at) AS mark FROM training_log GROUP BY station_id) marks USING (station_id)
    WHERE value IS NOT NULL
),
baseline AS (
    SELECT station_id, measure, count(*) AS old_count, avg(value) AS old_mean, min(value) AS low, max(value) AS high,
           CASE WHEN low = high THEN 0 ELSE stddev_pop(value) END AS old_std
    FROM aged
    WHERE NOT is_new
    GROUP BY station_id, measure
)
SELECT station_id, measure, old_count, count(*) AS new_count, old_mean, avg(value) AS new_mean, old_std,
       (new_mean - old_mean) / nullif(old_std, 0) AS shift,
       count(*) FILTER (value < low OR value > high) AS outside_range
FROM aged JOIN baseline USING (station_id, measure)
WHERE is_new
GROUP BY station_id, measure, old_count, old_mean, old_std
