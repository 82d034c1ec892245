-- The prediction for the month after each series' last one, with its band.
SELECT segment_id, geo, naics_code, (ref_date - INTERVAL 1 MONTH)::DATE AS data_through, ref_date AS target_month,
       predicted_value, predicted_value * (1 - width) AS low_value, predicted_value * (1 + width) AS high_value
FROM ${champion_predictions} JOIN ${band_widths} USING (naics_code)
WHERE upcoming
