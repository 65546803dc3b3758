-- Hourly means of pm25, with gaps of up to six hours interpolated.
WITH hours AS (
    SELECT station_id, date_trunc('hour', measured_at) AS hour_start, count(*) AS readings, avg(pm25) AS pm25
    FROM processed_readings
    WHERE isfinite(pm25)
    GROUP BY ALL
),
gaps AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER in_turn) AS span, lead(pm25) OVER in_turn AS next_pm25
    FROM hours WINDOW in_turn AS (PARTITION BY station_id ORDER BY hour_start)
)
SELECT *, false AS interpolated FROM hours
UNION ALL
SELECT station_id, hour_start + to_hours(step), 0, pm25 + (next_pm25 - pm25) * step / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM gaps WHERE span <= 7)
