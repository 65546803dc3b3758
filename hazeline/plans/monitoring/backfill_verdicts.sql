-- Whether each station can be backfilled from 22 to 30 March 2025.
WITH in_range AS (
    SELECT * FROM processed_readings WHERE CAST(measured_at AS DATE) BETWEEN DATE '2025-03-22' AND DATE '2025-03-30'
),
rates AS (
    WITH processed_readings AS (SELECT * FROM in_range) SELECT * FROM ${null_rates}
)
SELECT station_id, coalesce(total_rows, 0) AS rows_in_range, pm25_null_pct, pm10_null_pct, pm1_null_pct,
       coalesce(complete_rows, 0) AS complete_rows,
       CASE WHEN total_rows IS NULL THEN 'no_data'
            WHEN pm25_null_pct > 50 THEN 'pm25_nulls'
            WHEN pm10_null_pct > 50 THEN 'pm10_nulls'
            WHEN complete_rows < 100 THEN 'too_few_rows'
            ELSE 'ready' END AS verdict
FROM (SELECT DISTINCT station_id FROM processed_readings) stations LEFT JOIN rates USING (station_id)
