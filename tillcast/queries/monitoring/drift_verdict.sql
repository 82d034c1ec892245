-- Whether the error of the last four months calls for retraining.
SELECT max(ref_date) AS latest_date, (max(ref_date) - INTERVAL 3 MONTH)::DATE AS window_start,
       count(pct_error) AS scored_rows, avg(pct_error) AS recent_mape,
       5.616::DOUBLE AS threshold, coalesce(avg(pct_error) > 5.616, false) AS retrain
FROM prediction_history
WHERE ref_date >= (SELECT max(ref_date) - INTERVAL 3 MONTH FROM prediction_history)
