-- The rows of each signal by category and by geography.
SELECT 'category' AS breakdown, signal_name, naics_code AS group_value, count(*) AS row_count
FROM ${silver_signals} GROUP BY 2, 3
UNION ALL SELECT 'geo', signal_name, geo, count(*) FROM ${silver_signals} GROUP BY 2, 3
