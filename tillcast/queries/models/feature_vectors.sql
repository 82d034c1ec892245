-- The features as a list: of every feature row, and of the month after each series' last one.
SELECT false AS upcoming, segment_id, ref_date, geo, naics_code,
       [lag_1m, lag_2m, lag_3m, lag_6m, lag_12m, rolling_3m_avg, rolling_6m_avg, month, naics_encoded, geo_encoded] AS x
FROM ${gold_features}
UNION ALL
SELECT true, segment_id, next_month, geo, naics_code,
       [back[1], back[2], back[3], back[6], back[12], round(list_avg(back[1:3]), 2), round(list_avg(back[1:6]), 2),
        month(next_month), naics_encoded, geo_encoded]
FROM (
    SELECT segment_id, geo, naics_code, (max(ref_date) + INTERVAL 1 MONTH)::DATE AS next_month,
           list(value ORDER BY ref_date DESC) AS back
    FROM ${silver_retail}
    GROUP BY ALL
) JOIN ${categories} USING (naics_code) JOIN ${provinces} USING (geo)
WHERE back[12] IS NOT NULL
