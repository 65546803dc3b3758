-- Each day's means and index over all readings and over the clean ones.
WITH scoped AS (
    SELECT *, unnest(CASE route WHEN 'clean' THEN ['all', 'clean'] ELSE ['all'] END) AS scope FROM ${routed_values}
),
totals AS (
    SELECT station_id, CAST(measured_at AS DATE) AS date, scope, measure, count(*) AS readings,
           sum(CAST(CAST(value AS VARCHAR) AS DECIMAL(24, 12))) AS total, count(value) AS counted
    FROM scoped
    GROUP BY ALL
),
concentrations AS (
    SELECT station_id, date, scope, readings, max(mean) FILTER (measure = 'pm25') AS pm25,
           max(mean) FILTER (measure = 'pm10') AS pm10, pm25 AS fine, pm10 AS coarse
    FROM ${rounded_means}
    GROUP BY station_id, date, scope, readings
),
days AS ${banded_indices}
SELECT a.station_id, a.date, a.readings AS all_rows, coalesce(c.readings, 0) AS clean_rows,
       a.pm25 AS all_pm25, a.pm10 AS all_pm10, c.pm25 AS clean_pm25, c.pm10 AS clean_pm10,
       a.aqi AS all_aqi, c.aqi AS clean_aqi, a.aqi - c.aqi AS understated_by
FROM days a LEFT JOIN days c ON a.station_id = c.station_id AND a.date = c.date AND c.scope = 'clean'
WHERE a.scope = 'all'
