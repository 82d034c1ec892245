-- Every landed retail line, typed.
SELECT segment_id,
       CASE WHEN regexp_full_match(ref_date, ' *\d{4}-\d\d-\d\d *') THEN try_cast(ref_date AS DATE) END AS ref_date,
       nullif(geo, '') AS geo,
       nullif(naics_code, '') AS naics_code,
       nullif(naics_description, '') AS naics_description,
       CASE WHEN regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(value AS DOUBLE))
            THEN try_cast(value AS DOUBLE) END AS value,
       nullif(status, '') AS status,
       nullif(source_table, '') AS source_table,
       CASE WHEN regexp_full_match(pulled_at, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *')
            THEN try_cast(trim(pulled_at) AS TIMESTAMP) END AS pulled_at
FROM retail_landing
