-- The next-step samples of the stored readings.
WITH anchors AS (
    SELECT id, station_id, measured_at, row_number() OVER in_turn AS row_no, [pm25, pm10] AS y,
           flatten(list([pm1, pm10, pm25, rh, temperature, pm003])
                   OVER (in_turn ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)) AS x
    FROM ${complete_readings}
    WINDOW station AS (PARTITION BY station_id), in_turn AS (PARTITION BY station_id ORDER BY measured_at, id)
    QUALIFY count(*) OVER station >= 100 AND row_no BETWEEN 7 AND count(*) OVER station - 1
)
SELECT * EXCLUDE (y, split), y[1] AS pm25_next1, y[2] AS pm10_next1, split FROM ${split_samples}
