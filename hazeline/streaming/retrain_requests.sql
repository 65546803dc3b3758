-- The stations with at least two new readings, and the reading that made them due.
WITH marks AS (SELECT station_id, max(trained_at) AS last_trained_at FROM training_log GROUP BY station_id)
SELECT station_id, last_trained_at, min(id, 2)[2] AS trigger_id, count(*) AS new_rows
FROM processed_readings LEFT JOIN marks USING (station_id)
WHERE last_trained_at IS NULL OR measured_at > last_trained_at
GROUP BY station_id, last_trained_at
HAVING count(*) >= 2
