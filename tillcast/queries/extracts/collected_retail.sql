-- Provincial rows of both retail extracts that have a category code.
SELECT * FROM (
    SELECT segment_id,
           CASE WHEN regexp_full_match(ref_date, '\d{4}-\d\d') THEN try_cast(ref_date || '-01' AS DATE) END AS ref_date,
           nullif(geo, '') AS geo,
           CASE WHEN table_id = '20100057' THEN '454'
                WHEN contains(naics_label, '44-45') THEN '44'
                WHEN regexp_matches(naics_label, '\[\d{3,5}\]') THEN regexp_extract(naics_label, '\[(\d{3,5})\]', 1)
                WHEN regexp_matches(naics_label, '^\d{3}') THEN regexp_extract(naics_label, '^\d{3,5}')
           END AS naics_code,
           CASE WHEN table_id = '20100056' THEN naics_label END AS naics_description,
           value,
           nullif(status, '') AS status,
           table_id AS source_table
    FROM retail_extract
    WHERE geo IS NULL OR (geo <> 'Canada' AND NOT contains(geo, ','))
)
WHERE naics_code IS NOT NULL
