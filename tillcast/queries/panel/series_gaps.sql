-- The missing months of each series and the year-ago lags that they misalign.
SELECT segment_id, geo, naics_code, min(ref_date) AS first_date, max(ref_date) AS last_date,
       count(*) AS months_present,
       date_diff('month', min(ref_date), max(ref_date)) + 1 - count(*) AS months_missing,
       coalesce(max(date_diff('month', previous, ref_date)) - 1, 0) AS longest_gap,
       count(*) FILTER (twelve_back + INTERVAL 12 MONTH <> ref_date) AS misaligned_rows
FROM (
    SELECT *, lag(ref_date) OVER series AS previous, lag(ref_date, 12) OVER series AS twelve_back
    FROM ${silver_retail}
    WINDOW series AS (PARTITION BY segment_id, geo, naics_code ORDER BY ref_date)
)
GROUP BY ALL
