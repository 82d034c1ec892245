-- The newest feature row for every forecast request.
SELECT call_id, request.segment_id, category, request.geo,
       CASE WHEN category IS NULL OR request.geo IS NULL OR request.segment_id IS NULL THEN 'bad_request'
            WHEN ref_date IS NULL THEN 'no_data'
       END AS error,
       latest.* EXCLUDE (segment_id, geo, naics_code, naics_description, status)
FROM ${call_arguments} AS request
LEFT JOIN (SELECT DISTINCT ON (segment_id, geo, naics_code) * FROM ${gold_features} ORDER BY ref_date DESC) AS latest
    ON latest.segment_id = request.segment_id AND latest.geo = request.geo AND latest.naics_code = request.category
WHERE tool_name = 'predict_next_month'
