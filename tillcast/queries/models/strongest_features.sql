-- Each category's five strongest features in planners' words.
SELECT naics_code, rank, category_name, feature, label AS driver, round(mean_abs_shap) AS relative_importance,
       printf('Forecasts of %s sales depend most on %s.', category_name,
              first(label) OVER (PARTITION BY naics_code ORDER BY rank)) AS interpretation
FROM ${ranked_importance} JOIN ${feature_labels} USING (feature) JOIN ${categories} ON naics_code = category
WHERE rank <= 5
