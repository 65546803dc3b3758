-- The stored readings with NaN and the infinities as null.
SELECT id, station_id, measured_at,
       CASE WHEN isfinite(pm1) THEN pm1 END AS pm1,
       CASE WHEN isfinite(pm10) THEN pm10 END AS pm10,
       CASE WHEN isfinite(pm25) THEN pm25 END AS pm25,
       CASE WHEN isfinite(rh) THEN rh END AS rh,
       CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
       CASE WHEN isfinite(pm003) THEN pm003 END AS pm003
FROM processed_readings
