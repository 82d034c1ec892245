-- Every metric of the run history, with the per-category baselines as one more run.
SELECT run_name, metric, count(*) AS run_count, min(figure) AS min_value, max(figure) AS max_value
FROM (
    SELECT run_name, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS figure FROM model_runs
    UNION ALL
    SELECT 'baseline_per_category', naics_code || '_' || measure, figure
    FROM ${category_baseline_errors} UNPIVOT (figure FOR measure IN (mape_last_month, mape_same_month_ly))
)
WHERE figure IS NOT NULL
GROUP BY ALL
