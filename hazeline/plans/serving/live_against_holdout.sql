-- Each version's error in service against its test error.
SELECT live.station_id, live.model_version, used_rows, live.rmse AS live_rmse, run_id, tested.rmse AS holdout_rmse,
       live.rmse / nullif(tested.rmse, 0) AS error_ratio
FROM ${accuracy_per_version} live
LEFT JOIN ${model_versions} tested
       ON live.station_id = tested.station_id AND model_name = 'next_step'
      AND live.model_version = CAST(tested.model_version AS VARCHAR)
WHERE used_rows > 0 AND live.model_version IS NOT NULL
