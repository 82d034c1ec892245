-- The error of each naive forecast.
SELECT CASE prediction_col WHEN 'lag_1m' THEN 'baseline_last_month'
                           WHEN 'lag_12m' THEN 'baseline_same_month_last_year'
                           ELSE 'baseline_rolling_3m' END AS run_name,
       prediction_col,
       count(prediction) FILTER (value <> 0) AS scored_rows,
       avg(abs((value - prediction) / nullif(value, 0))) AS mape
FROM ${gold_features} UNPIVOT INCLUDE NULLS (prediction FOR prediction_col IN (lag_1m, lag_12m, rolling_3m_avg))
GROUP BY prediction_col
