-- The champion's holdout error and confidence by category and overall.
SELECT naics_code, coalesce(category_name, 'all') AS category_name, scored_rows, mape,
       CASE WHEN mape < 0.04 THEN 'high' WHEN mape < 0.06 THEN 'moderate' WHEN mape >= 0.06 THEN 'low' END
           AS confidence,
       mape >= 0.07 AS needs_review
FROM (
    SELECT coalesce(scored.naics_code, 'all') AS naics_code, count(*) FILTER (value <> 0) AS scored_rows,
           avg(abs((value - predicted_value) / nullif(value, 0))) AS mape
    FROM ${scored_features} AS scored JOIN ${holdout_split} USING (segment_id, ref_date, geo, naics_code)
    WHERE split = 'test'
    GROUP BY ROLLUP (scored.naics_code)
) LEFT JOIN ${categories} USING (naics_code)
