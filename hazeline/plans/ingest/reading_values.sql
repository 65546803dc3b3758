-- The stored readings with one row per measure, null values included.
SELECT id, station_id, measured_at, unnest([1, 2, 3, 4, 5, 6]) AS measure_no,
       unnest(['pm1', 'pm10', 'pm25', 'rh', 'temperature', 'pm003']) AS measure,
       unnest([pm1, pm10, pm25, rh, temperature, pm003]) AS value
FROM ${finite_readings}
