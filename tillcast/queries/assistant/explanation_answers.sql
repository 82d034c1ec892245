-- The strongest causes in the requested category, for every explanation request.
SELECT call_id, CASE WHEN category IS NULL THEN 'bad_request' WHEN naics_code IS NULL THEN 'no_data' END AS error,
       category_name, top_drivers, interpretation
FROM ${call_arguments}
LEFT JOIN (
    SELECT naics_code, category_name, interpretation,
           list({rank: rank, driver: driver, relative_importance: relative_importance} ORDER BY rank) AS top_drivers
    FROM ${strongest_features}
    GROUP BY ALL
) ON naics_code = category
WHERE tool_name = 'explain_prediction'
