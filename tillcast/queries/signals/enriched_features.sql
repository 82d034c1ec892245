-- Feature rows with the signals of the row before.
SELECT gold.*,
       lag(COLUMNS('^(cpi|gas_price_.*|trends_.*)$'))
           OVER (PARTITION BY segment_id, geo, naics_code ORDER BY ref_date) AS "\1_lag1"
FROM ${gold_features} AS gold LEFT JOIN ${wide_signals} USING (segment_id, ref_date, geo, naics_code)
