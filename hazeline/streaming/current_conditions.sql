-- The newest value of each station and measure, with its alert level.
SELECT station_id, measure, measured_at, value,
       CASE WHEN value >= danger_level THEN 'danger'
            WHEN value >= warning_level THEN 'warning'
            ELSE 'ok' END AS severity
FROM ${named_observations} observed JOIN ${seeded_thresholds} levels ON measure = levels.parameter
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, measure ORDER BY measured_at DESC, id DESC) = 1
