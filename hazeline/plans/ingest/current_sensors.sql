-- The sensors in each station's newest list.
WITH newest AS (
    SELECT * FROM ${sensor_lists}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT station_id, sensor_id, parameter_name, measure, fetched_at
FROM newest JOIN ${listed_sensors} listed USING (fetch_id) LEFT JOIN ${feed_names} feed USING (parameter_name)
