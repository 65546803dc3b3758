-- How many readings each station has gained since its last training.
WITH marks AS (SELECT station_id, max(trained_at) AS last_trained_at FROM training_log GROUP BY station_id)
SELECT station_id, last_trained_at,
       count(id) FILTER (last_trained_at IS NULL OR measured_at > last_trained_at) AS new_rows, new_rows >= 2 AS due
FROM processed_readings FULL JOIN marks USING (station_id)
GROUP BY station_id, last_trained_at
