-- Every entry of every accepted poll, with what became of it.
WITH polls AS (
    SELECT DISTINCT poll_id, station_id, polled_at,
           CASE WHEN json_valid(body) THEN body -> '$.results[*]' END AS results
    FROM latest_payloads
),
lists AS (
    SELECT station_id, fetched_at, max(fetch_id) AS fetch_id FROM ${sensor_lists} GROUP BY ALL
),
listed AS MATERIALIZED ${listed_sensors},
entries AS (
    SELECT poll_id, polls.station_id, polled_at, fetch_id, unnest(results) AS entry,
           CAST(generate_subscripts(results, 1) - 1 AS INTEGER) AS place
    FROM polls ASOF LEFT JOIN lists ON polls.station_id = lists.station_id AND polled_at >= fetched_at
),
typed AS (
    SELECT *, coalesce(nullif(entry ->> 'sensorsId', '0'), entry ->> 'sensorId') AS sensor,
           TRY_CAST(sensor AS BIGINT) AS sensor_id,
           CASE WHEN json_type(entry -> 'value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(entry ->> 'value' AS DOUBLE) END AS value
    FROM entries
)
SELECT station_id, polled_at AS measured_at, poll_id, place AS position, typed.sensor_id, parameter_name, measure,
       value,
       CASE WHEN sensor IS NULL THEN 'no_sensor_id'
            WHEN typed.fetch_id IS NULL THEN 'no_sensor_list'
            WHEN listed.sensor_id IS NULL THEN 'unlisted_sensor'
            WHEN measure IS NULL THEN 'unknown_parameter'
            WHEN value IS NULL THEN 'no_value'
            WHEN place < max(place) FILTER (value IS NOT NULL) OVER (PARTITION BY poll_id, measure) THEN 'overwritten'
            ELSE 'used' END AS outcome
FROM typed
LEFT JOIN listed ON typed.fetch_id = listed.fetch_id AND typed.sensor_id = listed.sensor_id
LEFT JOIN ${feed_names} feed USING (parameter_name)
