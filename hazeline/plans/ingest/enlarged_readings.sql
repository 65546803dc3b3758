-- The stored readings together with the clean ones that the log adds.
SELECT * FROM main.processed_readings
UNION ALL
SELECT 4000000000000000000 + row_number() OVER (ORDER BY station_id, measured_at), * EXCLUDE (target_table)
FROM ${appended_readings}
WHERE target_table = 'processed_readings'
