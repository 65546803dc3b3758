-- The first valid message of each station and instant, with its route.
SELECT station_id, measured_at, message_id, pm1, pm10, pm25, rh, temperature, pm003,
       CASE WHEN pm1 >= 25 OR pm10 >= 30 OR pm25 >= 40 OR rh >= 95 OR temperature >= 50 OR pm003 >= 5000
            THEN 'anomalous'
            WHEN list_count([pm1, pm10, pm25, rh, temperature, pm003]) = 6 THEN 'clean'
            ELSE 'incomplete' END AS route
FROM ${decoded_messages}
WHERE status = 'valid'
QUALIFY message_id = min(message_id) OVER (PARTITION BY station_id, measured_at)
