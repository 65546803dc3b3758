-- How many values reach the routing limit, the danger level or both.
WITH limits (measure, routing_limit) AS (
    VALUES ('pm1', 25e0), ('pm10', 30e0), ('pm25', 40e0), ('rh', 95e0), ('temperature', 50e0), ('pm003', 5000e0)
),
judged AS (
    SELECT measure, routing_limit, levels.danger_level, value, value >= routing_limit AS at_limit,
           value >= levels.danger_level AS at_danger,
           count(*) FILTER (value >= routing_limit) OVER (PARTITION BY station_id, measured_at) AS breaches
    FROM limits
    JOIN ${seeded_thresholds} levels ON measure = parameter
    LEFT JOIN ${routed_values} routed USING (measure)
)
SELECT measure, routing_limit, danger_level, count(value) AS readings,
       count(*) FILTER (at_limit AND at_danger) AS at_both, count(*) FILTER (at_limit AND NOT at_danger) AS limit_only,
       count(*) FILTER (at_danger AND NOT at_limit) AS danger_only,
       count(*) FILTER (at_limit AND breaches = 1) AS sole_cause
FROM judged
GROUP BY ALL
