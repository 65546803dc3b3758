-- The versions of the served model that were trained on stored readings.
SELECT run_id, v.station_id, model_version, v.algorithm, v.rmse, CASE WHEN isfinite(mae) THEN mae END AS mae,
       promoted AND model_version = max(model_version) FILTER (promoted) OVER (PARTITION BY v.station_id) AS is_active
FROM ${model_versions} v JOIN model_runs USING (run_id)
WHERE v.model_name = 'next_step' AND data_source = 'table'
