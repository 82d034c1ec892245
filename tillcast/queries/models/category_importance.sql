-- The mean absolute Shapley value of each feature in each category.
SELECT naics_code, min(naics_description) AS naics_description, feature, avg(abs(shap_value)) AS mean_abs_shap
FROM ${row_attributions} JOIN ${gold_features} USING (segment_id, ref_date, geo, naics_code)
GROUP BY naics_code, feature
