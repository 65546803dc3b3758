-- Counts, range, mean and deviation of each measure, by station and for the network.
SELECT station_id, measure, count(*) AS row_count, count(value) AS value_count, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM ${reading_values}
GROUP BY GROUPING SETS ((station_id, measure), (measure))
UNION ALL
SELECT NULL, measure, 0, 0, NULL, NULL, NULL, NULL
FROM ${feed_names}
WHERE NOT EXISTS (SELECT 1 FROM processed_readings)
