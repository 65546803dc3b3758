-- The errors of every sound model on its station's test samples.
WITH samples AS (
    SELECT station_id, pm25_next1, pm10_next1,
           [1e0,
            pm1_lag6, pm10_lag6, pm25_lag6, rh_lag6, temperature_lag6, pm003_lag6,
            pm1_lag5, pm10_lag5, pm25_lag5, rh_lag5, temperature_lag5, pm003_lag5,
            pm1_lag4, pm10_lag4, pm25_lag4, rh_lag4, temperature_lag4, pm003_lag4,
            pm1_lag3, pm10_lag3, pm25_lag3, rh_lag3, temperature_lag3, pm003_lag3,
            pm1_lag2, pm10_lag2, pm25_lag2, rh_lag2, temperature_lag2, pm003_lag2,
            pm1_lag1, pm10_lag1, pm25_lag1, rh_lag1, temperature_lag1, pm003_lag1] AS x
    FROM ${training_samples}
    WHERE split = 'test'
),
sound AS MATERIALIZED (
    SELECT * FROM served_models
    WHERE len(pm25_coef) = 37 AND len(pm10_coef) = 37
      AND len([weight FOR weight IN pm25_coef || pm10_coef IF isfinite(weight)]) = 74
),
errors AS (
    SELECT model_id, station_id, model_version, list_dot_product(pm25_coef, x) - pm25_next1 AS fine,
           list_dot_product(pm10_coef, x) - pm10_next1 AS coarse
    FROM sound JOIN samples USING (station_id)
),
scores AS (
    SELECT model_id, station_id, model_version, count(*) AS test_rows,
           sqrt(avg(fine * fine + coarse * coarse) / 2) AS rmse, avg(abs(fine) + abs(coarse)) / 2 AS mae
    FROM errors
    GROUP BY ALL
)
SELECT scores.*, model_version IS NOT DISTINCT FROM serving_version AS is_serving,
       row_number() OVER (PARTITION BY station_id ORDER BY rmse, model_version, model_id) = 1 AS is_best
FROM scores JOIN ${production_models} USING (station_id)
