-- The feature rows that the pulls of 2026 insert, update or delete.
SELECT changed.*, CASE WHEN earlier.segment_id IS NULL THEN 'insert' ELSE 'update' END AS change_type
FROM (SELECT * FROM ${gold_features} EXCEPT SELECT * FROM ${gold_before_2026}) AS changed
LEFT JOIN ${gold_before_2026} AS earlier USING (segment_id, geo, naics_code, ref_date)
UNION ALL
SELECT *, 'delete'
FROM ${gold_before_2026} ANTI JOIN ${gold_features} USING (segment_id, geo, naics_code, ref_date)
