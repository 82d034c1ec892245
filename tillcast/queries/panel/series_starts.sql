-- The first ten feature rows of each Ontario food series.
SELECT segment_id, row_number() OVER (PARTITION BY segment_id ORDER BY ref_date)::INT AS position,
       ref_date, value, lag_1m, lag_2m, lag_12m, rolling_3m_avg
FROM ${gold_features}
WHERE naics_code = '445' AND geo = 'Ontario'
QUALIFY position <= 10
