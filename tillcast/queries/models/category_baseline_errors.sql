-- The errors of two naive forecasts in each category.
SELECT naics_code,
       avg(abs((value - lag_1m) / nullif(value, 0))) AS mape_last_month,
       avg(abs((value - lag_12m) / nullif(value, 0))) AS mape_same_month_ly
FROM ${gold_features}
GROUP BY naics_code
