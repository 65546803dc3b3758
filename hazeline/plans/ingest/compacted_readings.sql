-- The first stored copy of each reading.
WITH grouped AS (
    SELECT min(id) AS id, count(*) AS copies,
           count(DISTINCT [pm1, pm10, pm25, rh, temperature, pm003]) > 1 AS conflicting
    FROM ${finite_readings}
    GROUP BY station_id, measured_at
)
SELECT station_id, measured_at, id, pm1, pm10, pm25, rh, temperature, pm003, copies, conflicting,
       row_number() OVER (PARTITION BY station_id ORDER BY measured_at) AS reading_no
FROM ${finite_readings} readings JOIN grouped USING (id)
