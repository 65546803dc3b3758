-- Size, completeness and freshness of each stored table per station, at the start of 3 April 2025.
WITH cells (asset_name, station_id, moment, width, missing) AS (
    SELECT 'processed_readings', station_id, measured_at, 9, 6 - list_count([pm1, pm10, pm25, rh, temperature, pm003])
    FROM ${finite_readings}
    UNION ALL
    SELECT 'raw_readings', station_id, measured_at, 6,
           list_sum([measured_at IS NULL, parameter IS NULL, isfinite(value) IS NOT TRUE]::INTEGER[])
    FROM raw_readings
    UNION ALL
    SELECT 'predictions', station_id, predicted_at, 9,
           4 - list_count([pm25_predicted, pm10_predicted, pm25_actual, pm10_actual])
           + list_sum([predicted_at IS NULL, model_version IS NULL]::INTEGER[])
    FROM ${finite_predictions}
    UNION ALL
    SELECT 'training_log', station_id, trained_at, 4, list_sum([trained_at IS NULL, rows_used IS NULL]::INTEGER[])
    FROM training_log
),
expected AS (
    SELECT unnest(['processed_readings', 'raw_readings', 'predictions', 'training_log']) AS asset_name, station_id,
           TIMESTAMP '2025-04-03' AS checked_at
    FROM (SELECT DISTINCT station_id FROM cells)
)
SELECT asset_name, station_id, checked_at, count(width) AS row_count, 1e2 * sum(missing) / sum(width) AS null_pct,
       (epoch_us(checked_at) - epoch_us(max(moment))) / 6e7 AS freshness_mins,
       CASE WHEN row_count = 0 THEN 'empty' WHEN freshness_mins <= 60 THEN 'fresh' ELSE 'stale' END AS status
FROM expected LEFT JOIN cells USING (asset_name, station_id)
GROUP BY asset_name, station_id, checked_at
