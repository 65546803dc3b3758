-- The stored observations as wide readings.
SELECT station_id, measured_at,
       avg(value) FILTER (measure = 'pm1') AS pm1, avg(value) FILTER (measure = 'pm10') AS pm10,
       avg(value) FILTER (measure = 'pm25') AS pm25, avg(value) FILTER (measure = 'rh') AS rh,
       avg(value) FILTER (measure = 'temperature') AS temperature, avg(value) FILTER (measure = 'pm003') AS pm003,
       count(*) AS observations
FROM ${named_observations}
WHERE measure IS NOT NULL AND value IS NOT NULL
GROUP BY station_id, measured_at
