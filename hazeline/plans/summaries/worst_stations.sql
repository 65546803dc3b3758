-- The ten stations with the highest index of each day.
SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY aqi DESC, station_id) AS INTEGER) AS place,
       station_id, aqi, aqi_category, count(*) OVER (PARTITION BY date) AS stations_ranked,
       median(aqi) OVER (PARTITION BY date) AS median_aqi
FROM ${daily_metrics}
WHERE aqi IS NOT NULL
QUALIFY place <= 10
