-- Lags and trailing means by rows, with the month and the encodings.
SELECT panel.*,
       lag(value, 1) OVER series AS lag_1m,
       lag(value, 2) OVER series AS lag_2m,
       lag(value, 3) OVER series AS lag_3m,
       lag(value, 6) OVER series AS lag_6m,
       lag(value, 12) OVER series AS lag_12m,
       round(avg(value) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 2) AS rolling_3m_avg,
       round(avg(value) OVER (series ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING), 2) AS rolling_6m_avg,
       month(ref_date)::INT AS month, naics_encoded, geo_encoded
FROM ${silver_retail} AS panel JOIN ${categories} USING (naics_code) JOIN ${provinces} USING (geo)
WINDOW series AS (PARTITION BY segment_id, geo, naics_code ORDER BY ref_date)
QUALIFY lag_12m IS NOT NULL
