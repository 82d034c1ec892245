-- Bronze retail rows counted in four ways.
SELECT 'category' AS breakdown, naics_code AS key_1, naics_description AS key_2, count(*) AS row_count
FROM ${bronze_retail} GROUP BY 2, 3
UNION ALL SELECT 'status', status, NULL, count(*) FROM ${bronze_retail} GROUP BY 2
UNION ALL SELECT 'geo', geo, NULL, count(*) FROM ${bronze_retail} GROUP BY 2
UNION ALL SELECT 'category_geo', naics_code, geo, count(*) FROM ${bronze_retail} GROUP BY 2, 3
