-- Every valid message with its time and measures.
SELECT message_id, log.station_id, appended_at, measured_at, pm1, pm10, pm25, rh, temperature, pm003
FROM raw_messages log JOIN ${decoded_messages} decoded USING (message_id)
WHERE status = 'valid'
