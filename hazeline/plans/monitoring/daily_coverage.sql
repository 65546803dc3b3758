-- The two-minute slots that each station filled per day, and its longest gap.
WITH clocked AS (
    SELECT station_id, CAST(measured_at AS DATE) AS date, epoch_us(measured_at) - epoch_us(date) AS micros
    FROM processed_readings
),
gaps AS (
    SELECT *, micros - lag(micros, 1, 0) OVER (PARTITION BY station_id, date ORDER BY micros) AS gap FROM clocked
)
SELECT station_id, date, count(*) AS readings, CAST(count(DISTINCT micros // 120000000) AS INTEGER) AS slots_filled,
       slots_filled * 100 / 720e0 AS coverage_pct,
       greatest(max(gap), 86400000000 - max(micros)) / 1e6 AS longest_gap_seconds
FROM gaps
GROUP BY station_id, date
