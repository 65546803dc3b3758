-- The runs of consecutive days with an index above 100.
SELECT station_id, min(date) AS first_date, max(date) AS last_date, CAST(count(*) AS INTEGER) AS day_count,
       max(aqi) AS peak_aqi, first(date ORDER BY aqi DESC, date) AS peak_date
FROM (
    SELECT *, date - CAST(row_number() OVER (PARTITION BY station_id ORDER BY date) AS INTEGER) AS streak
    FROM ${daily_metrics}
    WHERE aqi > 100
)
GROUP BY station_id, streak
