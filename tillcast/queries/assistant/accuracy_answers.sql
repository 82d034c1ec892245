-- The newest runs' errors beside the category's current error, for every accuracy request.
SELECT call_id, position, run_name, run_date, mape_pct, coalesce(category_name, category) AS category_name,
       round(100 * coalesce(width, 0.0468), 1) AS current_mape_pct
FROM ${call_arguments}
JOIN (
    SELECT row_number() OVER (ORDER BY start_time DESC, run_id)::INT AS position, run_name,
           make_timestamp(epoch_us(start_time))::DATE AS run_date,
           round(100 * metrics['mape']::DECIMAL(24, 14), 2)::DOUBLE AS mape_pct
    FROM model_runs
    WHERE metrics['mape'] > 0
) ON position <= months
LEFT JOIN ${band_widths} ON naics_code = category
WHERE tool_name = 'get_accuracy_history' AND category IS NOT NULL
