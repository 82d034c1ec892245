-- Each category's features, ranked.
SELECT naics_code AS category, feature, mean_abs_shap,
       row_number() OVER (PARTITION BY naics_code ORDER BY mean_abs_shap DESC, feature) AS rank
FROM ${category_importance}
