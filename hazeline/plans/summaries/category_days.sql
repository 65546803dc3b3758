-- Station-days per index category, by station and for the network.
SELECT station_id, aqi_category, count(*) AS station_days,
       count(*) / sum(count(*)) OVER (PARTITION BY station_id) AS share, max(aqi) AS max_aqi
FROM (SELECT station_id, aqi, coalesce(aqi_category, 'Unknown') AS aqi_category FROM ${daily_metrics})
GROUP BY GROUPING SETS ((station_id, aqi_category), (aqi_category))
