-- The stored observations that have a time, with their measure, if any, and their finite value.
SELECT id, station_id, measured_at, loaded_at, parameter, measure, CASE WHEN isfinite(value) THEN value END AS value
FROM raw_readings LEFT JOIN ${feed_names} feed ON parameter IN (parameter_name, measure)
WHERE measured_at IS NOT NULL
