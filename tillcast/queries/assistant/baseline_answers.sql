-- The category's error and the overall gain over last year's month, for every comparison request.
WITH newest AS (
    SELECT DISTINCT ON (run_name) run_name, metrics['mape'] AS error
    FROM model_runs
    WHERE metrics['mape'] IS NOT NULL
    ORDER BY start_time DESC, run_id
), requests AS (
    SELECT call_id, category,
           (SELECT error FROM newest WHERE run_name = 'xgboost_pooled_v1') AS model,
           (SELECT error FROM newest WHERE run_name = 'baseline_same_month_last_year') AS naive
    FROM ${call_arguments}
    WHERE tool_name = 'compare_to_baseline' AND category IS NOT NULL
)
SELECT call_id, coalesce(listed.category_name, category) AS category_name,
       round(100 * coalesce(mape, model), 1) AS model_mape_pct,
       round(100 * naive, 1) AS naive_baseline_mape_pct,
       round(100 * (naive - model) / nullif(naive, 0), 1) AS improvement_pct
FROM requests
LEFT JOIN ${categories} AS listed ON naics_code = category
LEFT JOIN ${holdout_accuracy} USING (naics_code)
WHERE model IS NOT NULL AND naive IS NOT NULL
