-- One national signal row per keyword and date, for the keywords that a segment has.
SELECT segment_id, ref_date, 'Canada' AS geo,
       CASE WHEN keyword IN ('grocery_delivery', 'food_prices_canada') THEN '445'
            WHEN keyword IN ('walmart_canada', 'costco_canada') THEN '455'
            WHEN keyword IN ('pharmacy_canada', 'shoppers_drug_mart') THEN '456'
            WHEN keyword IN ('gas_prices_canada', 'fuel_prices') THEN '457'
            ELSE '458'
       END AS naics_code,
       'trends_' || keyword AS signal_name, signal_value, 'google_trends' AS source
FROM trend_extract UNPIVOT INCLUDE NULLS (signal_value FOR keyword IN (COLUMNS(* EXCLUDE (segment_id, ref_date))))
QUALIFY count(signal_value) OVER (PARTITION BY segment_id, keyword) > 0
