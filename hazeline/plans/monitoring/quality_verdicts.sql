-- Whether each station has few enough nulls to train on.
SELECT * EXCLUDE (complete_rows), pm25_null_pct <= 50 AND pm10_null_pct <= 50 AS passed,
       CASE WHEN pm25_null_pct > 50 THEN 'pm25_nulls' WHEN pm10_null_pct > 50 THEN 'pm10_nulls' END AS reason
FROM ${null_rates}
