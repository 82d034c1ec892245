-- The champion's prediction for every feature row.
SELECT segment_id, ref_date, geo, naics_code, value, predicted_value
FROM ${gold_features} JOIN ${champion_predictions} USING (segment_id, ref_date, geo, naics_code)
