-- The champion's error beside each naive forecast's on the same holdout rows.
SELECT coalesce(compared.naics_code, 'all') AS naics_code, baseline, count(*) AS scored_rows,
       avg(abs((value - naive) / value)) AS baseline_mape,
       avg(abs((value - predicted_value) / value)) AS model_mape,
       100 * (baseline_mape - model_mape) / nullif(baseline_mape, 0) AS improvement_pct
FROM (
    SELECT naics_code, value, predicted_value,
           unnest(['lag_1m', 'lag_12m', 'rolling_3m_avg']) AS baseline,
           unnest([lag_1m, lag_12m, rolling_3m_avg]) AS naive
    FROM ${gold_features}
    JOIN ${champion_predictions} USING (segment_id, ref_date, geo, naics_code)
    JOIN ${holdout_split} USING (segment_id, ref_date, geo, naics_code)
    WHERE split = 'test' AND is_complete AND value <> 0
) AS compared
GROUP BY baseline, ROLLUP (compared.naics_code)
