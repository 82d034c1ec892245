-- The size, width and date range of each layer's tables.
SELECT 'bronze_retail' AS table_name, count(*) AS row_count, 9 AS column_count,
       min(ref_date) AS first_date, max(ref_date) AS last_date
FROM ${bronze_retail}
UNION ALL SELECT 'bronze_signals', count(*), 8, min(ref_date), max(ref_date) FROM ${bronze_signals}
UNION ALL SELECT 'silver_retail', count(*), 7, min(ref_date), max(ref_date) FROM ${silver_retail}
UNION ALL SELECT 'silver_signals', count(*), 8, min(ref_date), max(ref_date) FROM ${silver_signals}
UNION ALL SELECT 'gold_features', count(*), 17, min(ref_date), max(ref_date) FROM ${gold_features}
