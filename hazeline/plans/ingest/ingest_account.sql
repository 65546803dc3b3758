-- What became of each station's polls, and its readings and blocks afterwards.
WITH judged AS (
    SELECT *, CASE
        WHEN poll_id > min(poll_id) OVER (PARTITION BY station_id, measured_at) THEN 'repeated'
        WHEN pm1 >= 25 OR pm10 >= 30 OR pm25 >= 40 OR rh >= 95 OR temperature >= 50 OR pm003 >= 5000 THEN 'anomalous'
        WHEN list_count([pm1, pm10, pm25, rh, temperature, pm003]) = 6 THEN 'clean'
        ELSE 'incomplete' END AS fate
    FROM ${polled_readings}
),
enlarged AS (
    SELECT * FROM processed_readings
    UNION ALL
    SELECT poll_id, station_id, measured_at, pm1, pm10, pm25, rh, temperature, pm003
    FROM judged ANTI JOIN processed_readings USING (station_id, measured_at)
    WHERE fate = 'clean'
),
blocks AS (
    WITH processed_readings AS (SELECT * FROM enlarged)
    SELECT station_id, count(*) AS blocks, last(aqi ORDER BY block_no) AS last_block_aqi
    FROM ${block_metrics} GROUP BY station_id
),
fates AS (
    SELECT landed.station_id, coalesce(fate, 'rejected') AS fate
    FROM (SELECT DISTINCT poll_id, station_id FROM latest_payloads) landed LEFT JOIN judged USING (poll_id)
    UNION ALL
    SELECT station_id, 'stored' FROM enlarged
)
SELECT station_id, count(*) FILTER (fate <> 'stored') AS polls, count(*) FILTER (fate = 'rejected') AS rejected,
       count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'anomalous') AS anomalous,
       count(*) FILTER (fate = 'clean') AS clean, count(*) FILTER (fate = 'incomplete') AS incomplete,
       count(*) FILTER (fate = 'stored') AS stored_rows, coalesce(max(blocks), 0) AS blocks,
       max(last_block_aqi) AS last_block_aqi
FROM fates LEFT JOIN blocks USING (station_id)
GROUP BY station_id
