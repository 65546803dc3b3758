-- One wide reading per accepted poll.
SELECT poll_id, station_id, measured_at,
       max(used) FILTER (measure = 'pm1') AS pm1, max(used) FILTER (measure = 'pm10') AS pm10,
       max(used) FILTER (measure = 'pm25') AS pm25, max(used) FILTER (measure = 'rh') AS rh,
       max(used) FILTER (measure = 'temperature') AS temperature, max(used) FILTER (measure = 'pm003') AS pm003
FROM (SELECT *, CASE WHEN outcome = 'used' THEN value END AS used FROM ${polled_values})
GROUP BY poll_id, station_id, measured_at
