-- The price index of each forecast category and province.
SELECT segment_id, ref_date, geo, naics_code, value AS cpi_value
FROM ${recent_prices}
JOIN ${provinces} USING (geo)
JOIN (VALUES ('Food purchased from stores', '445'), ('All-items', '455'), ('Health and personal care', '456'),
             ('Gasoline', '457'), ('Clothing and footwear', '458')) AS products(product, naics_code) USING (product)
WHERE table_id = '18100004'
