-- The banded category of the stored readings against their ratio category.
WITH forecasts AS (
    SELECT id, pm25 AS pm25_predicted, pm10 AS pm10_predicted, pm25 AS pm25_actual, pm10 AS pm10_actual
    FROM ${finite_readings}
)
SELECT coalesce(banded.aqi_category, 'Unknown') AS banded_category,
       coalesce(ratio.aqi_category, 'Unknown') AS serving_category, count(*) AS readings,
       avg(abs(CAST(aqi AS BIGINT) - aqi_actual)) AS mean_gap, max(abs(CAST(aqi AS BIGINT) - aqi_actual)) AS max_gap
FROM ${reading_indices} banded JOIN ${rated_forecasts} ratio USING (id)
GROUP BY ALL
