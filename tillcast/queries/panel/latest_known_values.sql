-- The latest non-null value of each feature column in each series.
SELECT segment_id, max(ref_date) AS ref_date, geo, naics_code,
       arg_max(COLUMNS(* EXCLUDE (segment_id, ref_date, geo, naics_code)), gold.ref_date) AS "\0"
FROM ${gold_features} AS gold
GROUP BY segment_id, geo, naics_code
