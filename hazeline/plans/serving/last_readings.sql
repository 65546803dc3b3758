-- Each station's six newest complete readings.
SELECT station_id, CAST(row_number() OVER (PARTITION BY station_id ORDER BY measured_at, id) AS INTEGER) AS slot,
       * EXCLUDE (station_id), count(*) OVER (PARTITION BY station_id) = 6 AS enough_rows
FROM (
    SELECT * FROM ${complete_readings}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY measured_at DESC, id DESC) <= 6
)
