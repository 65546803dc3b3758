-- The sensors of each list; of a repeated id the last entry counts.
SELECT fetch_id, TRY_CAST(entry ->> 'id' AS BIGINT) AS sensor_id, entry ->> '$.parameter.name' AS parameter_name
FROM (SELECT fetch_id, unnest(sensors) AS entry, generate_subscripts(sensors, 1) AS place FROM ${sensor_lists})
WHERE json_type(entry -> 'id') IN ('BIGINT', 'UBIGINT')
QUALIFY place = max(place) OVER (PARTITION BY fetch_id, sensor_id)
