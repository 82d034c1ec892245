-- Price rows with a readable month from 2017 on.
SELECT * REPLACE (try_cast(ref_date || '-01' AS DATE) AS ref_date)
FROM price_extract
WHERE regexp_full_match(ref_date, '\d{4}-(0[1-9]|1[0-2])') AND ref_date >= '2017-01'
