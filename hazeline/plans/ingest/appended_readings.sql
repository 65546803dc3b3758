-- The readings of the log that the readings table and the anomalies table gain.
SELECT station_id, measured_at,
       CASE route WHEN 'clean' THEN 'processed_readings' ELSE 'anomalies' END AS target_table,
       pm1, pm10, pm25, rh, temperature, pm003
FROM ${routed_readings} routed
WHERE route = 'anomalous' OR route = 'clean' AND NOT EXISTS (
    SELECT 1 FROM processed_readings kept
    WHERE kept.station_id = routed.station_id AND kept.measured_at = routed.measured_at
)
