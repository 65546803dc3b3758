-- The runs of consecutive lists that hold a sensor under one name.
WITH latest AS (
    SELECT station_id, fetched_at, max(fetch_id) AS fetch_id FROM ${sensor_lists} GROUP BY ALL
),
lists AS (
    SELECT *, row_number() OVER in_turn AS list_no, lead(fetched_at) OVER in_turn AS next_at
    FROM latest WINDOW in_turn AS (PARTITION BY station_id ORDER BY fetched_at)
),
runs AS (
    SELECT *, list_no - row_number() OVER (PARTITION BY station_id, sensor_id, parameter_name ORDER BY list_no) AS run
    FROM lists JOIN ${listed_sensors} listed USING (fetch_id)
)
SELECT station_id, sensor_id, min(fetched_at) AS valid_from, last(next_at ORDER BY list_no) AS valid_to,
       parameter_name, count(*) AS fetches
FROM runs
GROUP BY station_id, sensor_id, parameter_name, run
