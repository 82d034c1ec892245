-- Each series' prediction from its latest known features, as published. Nodes count from 1.
WITH walks AS (
    SELECT *,
           [lag_1m, lag_2m, lag_3m, lag_6m, lag_12m, rolling_3m_avg, rolling_6m_avg,
            month, naics_encoded, geo_encoded] AS x,
           2 + ((x[places[1]] >= thresholds[1]) IS TRUE)::INT AS child,
           2 * child + ((x[places[child]] >= thresholds[child]) IS TRUE)::INT AS grandchild,
           2 * grandchild + ((x[places[grandchild]] >= thresholds[grandchild]) IS TRUE)::INT AS leaf
    FROM ${latest_known_values}, ${indexed_trees}
)
SELECT segment_id, naics_code, geo AS province, category_name AS category,
       round(billions, 3) AS forecast_billions,
       round(billions * (1 - width), 3) AS low_billions,
       round(billions * (1 + width), 3) AS high_billions,
       CASE naics_code WHEN '457' THEN 'moderate' WHEN '458' THEN 'low' ELSE 'high' END AS confidence,
       printf('±%.1f%%', round(100 * width, 1)) AS forecast_error_pct,
       'year-over-year seasonality' AS primary_driver
FROM (SELECT segment_id, geo, naics_code, sum(leaf_values[leaf - 7]) / 1e6 AS billions FROM walks GROUP BY ALL)
JOIN ${band_widths} USING (naics_code)
