-- The champion's predictions for the complete rows of the backtest months, with their errors.
SELECT segment_id, ref_date, naics_code, category_name, geo,
       round(value, 2) AS actual_value,
       round(scored.predicted_value, 2) AS predicted_value,
       round(abs(value - scored.predicted_value), 2) AS abs_error,
       round(100 * abs(value - scored.predicted_value) / nullif(value, 0), 4) AS pct_error,
       'champion' AS model_version, DATE '2026-06-01' AS run_date
FROM ${scored_features} AS scored
JOIN ${holdout_split} USING (segment_id, ref_date, geo, naics_code)
JOIN ${categories} USING (naics_code)
WHERE is_complete AND ref_date BETWEEN DATE '2025-01-01' AND DATE '2026-02-01'
