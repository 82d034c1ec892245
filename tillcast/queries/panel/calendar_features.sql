-- Lags and trailing means by calendar month, with the month and the encodings.
SELECT panel.*,
       max(value) OVER (series RANGE BETWEEN INTERVAL 1 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING) AS lag_1m,
       max(value) OVER (series RANGE BETWEEN INTERVAL 2 MONTH PRECEDING AND INTERVAL 2 MONTH PRECEDING) AS lag_2m,
       max(value) OVER (series RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 3 MONTH PRECEDING) AS lag_3m,
       max(value) OVER (series RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 6 MONTH PRECEDING) AS lag_6m,
       max(value) OVER (series RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND INTERVAL 12 MONTH PRECEDING) AS lag_12m,
       round(avg(value) OVER (series RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING), 2)
           AS rolling_3m_avg,
       round(avg(value) OVER (series RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND INTERVAL 1 MONTH PRECEDING), 2)
           AS rolling_6m_avg,
       month(ref_date)::INT AS month, naics_encoded, geo_encoded
FROM ${silver_retail} AS panel JOIN ${categories} USING (naics_code) JOIN ${provinces} USING (geo)
WINDOW series AS (PARTITION BY segment_id, geo, naics_code ORDER BY ref_date)
QUALIFY lag_12m IS NOT NULL
