-- The measures of incoming readings that reach an alert level.
SELECT station_id, measured_at, measure AS failed_parameter, value,
       CASE WHEN value >= danger_level THEN danger_level ELSE warning_level END AS threshold,
       CASE WHEN value >= danger_level THEN 'danger' ELSE 'warning' END AS severity
FROM ${routed_values}
WHERE value >= warning_level OR value >= danger_level
