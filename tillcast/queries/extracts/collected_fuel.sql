-- The mean price of regular fuel in each province, once per category.
SELECT segment_id, ref_date,
       CASE WHEN geo LIKE 'Ottawa%' THEN 'Ontario' ELSE split_part(geo, ', ', 2) END AS geo,
       unnest(['445', '455', '456', '457', '458']) AS naics_code,
       'gas_price_cents_per_litre' AS signal_name,
       avg(value) AS signal_value,
       'statcan_18100001' AS source
FROM ${recent_prices}
WHERE table_id = '18100001'
  AND contains(product, 'Regular unleaded')
  AND geo IN ('Toronto, Ontario', 'Ottawa-Gatineau, Ontario part, Ontario/Quebec', 'Thunder Bay, Ontario',
              'Montréal, Quebec', 'Québec, Quebec', 'Vancouver, British Columbia', 'Victoria, British Columbia',
              'Edmonton, Alberta', 'Calgary, Alberta', 'Winnipeg, Manitoba',
              'Regina, Saskatchewan', 'Saskatoon, Saskatchewan')
GROUP BY 1, 2, 3
