-- The track record with the backtest merged in.
SELECT * FROM ${backtest_rows}
UNION ALL BY NAME
SELECT * FROM prediction_history ANTI JOIN ${backtest_rows} USING (segment_id, ref_date, geo, naics_code)
