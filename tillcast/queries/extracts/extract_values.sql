-- The distinct geographies, labels and products of each extract.
SELECT 'retail_extract' AS extract_name, table_id, column_name, column_value
FROM retail_extract UNPIVOT (column_value FOR column_name IN (geo, naics_label))
UNION
SELECT 'price_extract', table_id, column_name, column_value
FROM price_extract UNPIVOT (column_value FOR column_name IN (geo, product))
