-- The runs of at least six readings with identical particle masses.
WITH firsts AS (
    SELECT * FROM ${complete_readings} QUALIFY id = min(id) OVER (PARTITION BY station_id, measured_at)
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY measured_at)
              - row_number() OVER (PARTITION BY station_id, pm1, pm10, pm25 ORDER BY measured_at) AS run
    FROM firsts
)
SELECT station_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS readings, pm1, pm10, pm25
FROM runs
GROUP BY station_id, pm1, pm10, pm25, run
HAVING count(*) >= 6
