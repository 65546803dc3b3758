-- Anomalous readings grouped by pauses of more than 30 minutes.
WITH marked AS (
    SELECT *, measured_at > lag(measured_at) OVER (PARTITION BY station_id ORDER BY measured_at) + INTERVAL 30 MINUTE
              AS after_pause
    FROM ${routed_readings}
    WHERE route = 'anomalous'
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY station_id ORDER BY measured_at) AS episode FROM marked
)
SELECT station_id, min(measured_at) AS started_at, max(measured_at) AS ended_at, count(*) AS readings,
       max(pm25) AS max_pm25, max(pm10) AS max_pm10
FROM numbered
GROUP BY station_id, episode
