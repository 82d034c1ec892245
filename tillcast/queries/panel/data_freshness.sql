-- The latest month and the row count of silver and gold.
SELECT 'silver' AS layer, max(ref_date) AS latest_date, count(*) AS row_count FROM ${silver_retail}
UNION ALL SELECT 'gold', max(ref_date), count(*) FROM ${gold_features}
