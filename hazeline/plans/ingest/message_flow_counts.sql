-- What became of the messages of each station and day.
WITH classed AS (
    SELECT log.station_id, CAST(appended_at AS DATE) AS date,
           CASE WHEN status <> 'valid' THEN status ELSE coalesce(route, 'repeated') END AS fate
    FROM raw_messages log
    JOIN ${decoded_messages} decoded USING (message_id)
    LEFT JOIN ${routed_readings} routed USING (message_id)
)
SELECT station_id, date, count(*) AS input_count,
       count(*) FILTER (fate = 'malformed') AS malformed, count(*) FILTER (fate = 'bad_time') AS bad_time,
       count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'anomalous') AS anomalous,
       count(*) FILTER (fate = 'clean') AS clean, count(*) FILTER (fate = 'incomplete') AS incomplete,
       clean + anomalous AS output_count, input_count - output_count AS filtered_count
FROM classed
GROUP BY station_id, date
