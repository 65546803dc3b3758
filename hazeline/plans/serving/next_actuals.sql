-- Each complete reading with the first later one that has pm25 and pm10.
WITH actuals AS (
    SELECT * FROM processed_readings
    WHERE isfinite(pm25) AND isfinite(pm10)
    QUALIFY id = min(id) OVER (PARTITION BY station_id, measured_at)
)
SELECT r.id, r.station_id, r.measured_at, a.id AS actual_id, a.measured_at AS actual_at, a.pm25 AS pm25_actual,
       a.pm10 AS pm10_actual, (epoch_us(a.measured_at) - epoch_us(r.measured_at)) / 1e6 AS wait_seconds,
       wait_seconds > 600 AS timed_out
FROM ${complete_readings} r ASOF LEFT JOIN actuals a ON r.station_id = a.station_id AND r.measured_at < a.measured_at
