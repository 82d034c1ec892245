-- The error that sizes each forecast category's band.
SELECT naics_code, listed.category_name, coalesce(mape, 0.0468) AS width
FROM ${categories} AS listed LEFT JOIN ${holdout_accuracy} USING (naics_code)
