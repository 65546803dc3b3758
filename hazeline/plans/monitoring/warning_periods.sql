-- The runs of consecutive values at or above the warning level.
WITH counted AS (
    SELECT *, count(*) FILTER (value < warning_level) OVER in_turn AS run, lead(measured_at) OVER in_turn AS next_at
    FROM ${reading_values} measured JOIN ${seeded_thresholds} levels ON measure = parameter
    WHERE value IS NOT NULL
    WINDOW in_turn AS (PARTITION BY station_id, measure ORDER BY measured_at, id)
)
SELECT station_id, measure, first(id ORDER BY measured_at, id) AS first_id, min(measured_at) AS started_at,
       max(measured_at) AS ended_at, last(next_at ORDER BY measured_at, id) AS cleared_at, count(*) AS readings,
       max(value) AS peak_value, CASE WHEN max(value) >= danger_level THEN 'danger' ELSE 'warning' END AS severity
FROM counted
WHERE value >= warning_level
GROUP BY station_id, measure, danger_level, run
