-- The routed readings with one row per measure, beside its alert levels.
SELECT routed.*, warning_level, danger_level
FROM (
    SELECT station_id, measured_at, route, unnest(['pm1', 'pm10', 'pm25', 'rh', 'temperature', 'pm003']) AS measure,
           unnest([pm1, pm10, pm25, rh, temperature, pm003]) AS value
    FROM ${routed_readings}
) routed JOIN ${seeded_thresholds} levels ON measure = parameter
