-- The forecast, band, confidence and main causes for every forecast request.
SELECT call_id, error, category_name, scored.geo AS province, scored.ref_date AS data_through,
       printf('$%.2fB', round(predicted_value / 1e6, 2)) AS forecast,
       printf('$%.2fB', round(predicted_value * (1 - width) / 1e6, 2)) AS confidence_lower,
       printf('$%.2fB', round(predicted_value * (1 + width) / 1e6, 2)) AS confidence_upper,
       printf('±%.1f%%', round(100 * width, 1)) AS forecast_error_pct,
       CASE WHEN width < 0.04 THEN 'high' WHEN width < 0.06 THEN 'moderate' WHEN width >= 0.06 THEN 'low' END
           AS confidence_level,
       width >= 0.07 AS needs_review,
       CASE WHEN error IS NULL THEN coalesce(causes[1], 'recent trends') END AS primary_driver,
       causes[2] AS secondary_driver
FROM (SELECT *, category AS naics_code FROM ${requested_rows})
LEFT JOIN (
    SELECT *
    FROM ${scored_features}
    JOIN ${band_widths} USING (naics_code)
    LEFT JOIN (SELECT naics_code, list(driver ORDER BY rank) AS causes FROM ${strongest_features} GROUP BY ALL)
        USING (naics_code)
) AS scored USING (segment_id, ref_date, geo, naics_code)
