-- The runs, wins and promotions of each algorithm.
SELECT r.model_name, r.algorithm, count(*) AS runs, count(*) FILTER (isfinite(r.rmse) IS NOT TRUE) AS failed_runs,
       avg(r.rmse) FILTER (isfinite(r.rmse)) AS mean_rmse, count(model_version) AS wins,
       count(*) FILTER (promoted) AS promotions, count(*) FILTER (stage = 'Production') AS in_production
FROM model_runs r LEFT JOIN ${model_versions} v USING (run_id)
GROUP BY ALL
