-- Six steps of each station's model, each fed with the one before.
WITH RECURSIVE inputs AS (
    SELECT station_id, max(measured_at) AS predicted_at,
           flatten(list([pm1, pm10, pm25, rh, temperature, pm003] ORDER BY slot)) AS x
    FROM ${last_readings}
    GROUP BY station_id
    HAVING list_count(x) = 36
),
serving AS (
    SELECT * FROM ${servable_models}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY promoted_at DESC, model_version DESC) = 1
),
steps AS (
    SELECT station_id, 0 AS step, predicted_at, x FROM inputs
    UNION ALL
    SELECT station_id, step + 1, predicted_at,
           x[7:] || [x[31], list_dot_product(pm10_coef, [1e0] || x), list_dot_product(pm25_coef, [1e0] || x)] || x[34:]
    FROM steps JOIN serving USING (station_id)
    WHERE step < 6
)
SELECT station_id, step, predicted_at, model_version, x[33] AS pm25_predicted, x[32] AS pm10_predicted
FROM steps JOIN serving USING (station_id)
WHERE step > 0
