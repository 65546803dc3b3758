-- The daily metrics with what late observations changed.
WITH flagged AS (
    SELECT *, loaded_at >= CAST(measured_at AS DATE) + INTERVAL 1 DAY AS late FROM raw_readings
),
arrivals AS (
    SELECT station_id, CAST(measured_at AS DATE) AS date, count(*) FILTER (late) AS late_rows,
           CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'replaced' ELSE 'kept' END AS outcome
    FROM flagged
    GROUP BY ALL
),
nightly AS (
    WITH raw_readings AS (SELECT * FROM flagged WHERE NOT late)
    SELECT station_id, date, aqi AS aqi_before FROM ${daily_metrics}
)
SELECT days.* EXCLUDE (aqi_partial), outcome, aqi_before, late_rows
FROM ${daily_metrics} days JOIN arrivals USING (station_id, date) LEFT JOIN nightly USING (station_id, date)
