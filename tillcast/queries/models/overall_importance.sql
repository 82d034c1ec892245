-- The features ranked by mean absolute Shapley value.
SELECT feature, avg(abs(shap_value)) AS mean_abs_shap, row_number() OVER (ORDER BY mean_abs_shap DESC, feature) AS rank
FROM ${row_attributions}
GROUP BY feature
