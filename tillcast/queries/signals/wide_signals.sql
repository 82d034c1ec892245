-- One column per signal.
SELECT * FROM ${silver_signals} PIVOT (
    avg(signal_value) FOR signal_name IN (
        'cpi', 'gas_price_cents_per_litre', 'trends_clothing_sale_canada', 'trends_costco_canada',
        'trends_fashion_canada', 'trends_food_prices_canada', 'trends_fuel_prices', 'trends_gas_prices_canada',
        'trends_grocery_delivery', 'trends_pharmacy_canada', 'trends_shoppers_drug_mart', 'trends_walmart_canada'
    )
    GROUP BY segment_id, ref_date, geo, naics_code
)
