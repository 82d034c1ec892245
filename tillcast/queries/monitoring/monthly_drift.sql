-- Each month's error and the drift verdict as of that month, by category and overall.
SELECT DISTINCT ON (scope, grouped_code, ref_date)
       scope, grouped_code AS naics_code, ref_date,
       count(pct_error) OVER (months RANGE CURRENT ROW) AS scored_rows,
       avg(pct_error) OVER (months RANGE CURRENT ROW) AS month_mape,
       avg(pct_error) OVER (months RANGE INTERVAL 3 MONTH PRECEDING) AS recent_mape,
       coalesce(recent_mape > 5.616, false) AS retrain
FROM (
    SELECT unnest(['category', 'all']) AS scope, unnest([naics_code, 'all']) AS grouped_code, ref_date, pct_error
    FROM prediction_history
)
WINDOW months AS (PARTITION BY scope, grouped_code ORDER BY ref_date)
