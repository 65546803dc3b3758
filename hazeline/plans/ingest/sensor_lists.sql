-- The location answers whose first result has an array of sensors.
SELECT fetch_id, station_id, fetched_at, CAST(sensors AS JSON[]) AS sensors
FROM (SELECT *, CASE WHEN json_valid(body) THEN body -> '$.results[0].sensors' END AS sensors FROM location_payloads)
WHERE json_type(sensors) = 'ARRAY'
