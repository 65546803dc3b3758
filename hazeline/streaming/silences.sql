-- The stretches of more than 600 seconds in which a station sent nothing.
WITH signs AS (
    SELECT station_id, appended_at AS silent_from, max(appended_at) OVER () AS log_end,
           lead(appended_at) OVER (PARTITION BY station_id ORDER BY appended_at) AS resumed_at
    FROM (SELECT DISTINCT station_id, appended_at FROM raw_messages)
)
SELECT station_id, silent_from, resumed_at,
       (epoch_us(coalesce(resumed_at, log_end)) - epoch_us(silent_from)) / 1e6 AS silent_seconds
FROM signs
WHERE silent_seconds > 600
