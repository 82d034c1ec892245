-- The forecast categories with their names and numbers.
SELECT * FROM (
    VALUES ('445', 'Food and Beverage', 1), ('455', 'General Merchandise', 2), ('456', 'Health and Personal Care', 3),
           ('457', 'Gasoline Stations', 4), ('458', 'Clothing and Accessories', 5)
) AS listed(naics_code, category_name, naics_encoded)
