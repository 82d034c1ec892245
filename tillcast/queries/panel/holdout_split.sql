-- Each feature row's side of the twelve-month holdout, and whether it has all features.
SELECT segment_id, ref_date, geo, naics_code,
       (max(ref_date) OVER () - INTERVAL 12 MONTH)::DATE AS cutoff_date,
       CASE WHEN ref_date <= cutoff_date THEN 'train' ELSE 'test' END AS split,
       lag_1m + lag_2m + lag_3m + lag_6m + lag_12m + rolling_3m_avg + rolling_6m_avg IS NOT NULL AS is_complete
FROM ${gold_features}
