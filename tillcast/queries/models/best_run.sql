-- The training run with the lowest error, as the first champion.
SELECT run_id, run_name, metrics['mape'] AS mape, model_path, 'champion' AS model_alias, 1 AS model_version
FROM model_runs
WHERE starts_with(run_name, 'xgboost') AND mape IS NOT NULL
ORDER BY mape, start_time DESC, run_id
LIMIT 1
