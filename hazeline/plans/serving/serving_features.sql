-- The features of each station's six newest complete readings, if none of them is missing.
WITH anchors AS (
    SELECT station_id, max(measured_at) AS predicted_at, 1 AS row_no, [] AS y,
           flatten(list([pm1, pm10, pm25, rh, temperature, pm003] ORDER BY slot)) AS x
    FROM ${last_readings}
    GROUP BY station_id
)
SELECT * EXCLUDE (y, split) FROM ${split_samples}
