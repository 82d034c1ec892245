-- The forecast provinces with their numbers.
SELECT * FROM (
    VALUES ('Ontario', 1), ('Quebec', 2), ('British Columbia', 3), ('Alberta', 4), ('Manitoba', 5), ('Saskatchewan', 6)
) AS listed(geo, geo_encoded)
