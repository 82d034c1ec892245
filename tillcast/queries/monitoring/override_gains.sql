-- The error of the last override of each series and month beside that of the model's prediction on record.
SELECT coalesce(compared.naics_code, 'all') AS naics_code, count(*) AS compared_overrides,
       count(*) FILTER (model_first) AS predicted_before_override,
       count(*) FILTER (planner < model) AS planner_wins, avg(planner) AS planner_mape, avg(model) AS model_mape,
       100 * (model_mape - planner_mape) / nullif(model_mape, 0) AS improvement_pct
FROM (
    SELECT naics_code, run_date <= entered_at::DATE AS model_first,
           abs((known.actual_value - known.override_value) / known.actual_value) AS planner,
           abs((known.actual_value - predicted_value) / known.actual_value) AS model
    FROM ${override_outcomes} AS known
    JOIN forecast_overrides USING (override_id)
    JOIN prediction_history USING (segment_id, ref_date, geo, naics_code)
    QUALIFY known.pct_error IS NOT NULL AND row_number() OVER (
        PARTITION BY segment_id, ref_date, geo, naics_code ORDER BY entered_at DESC NULLS LAST, override_id DESC) = 1
) AS compared
GROUP BY ROLLUP (compared.naics_code)
HAVING count(*) > 0
