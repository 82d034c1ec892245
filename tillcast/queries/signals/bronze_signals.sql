-- Every landed signal line, typed.
SELECT segment_id,
       CASE WHEN regexp_full_match(ref_date, ' *\d{4}-\d\d-\d\d *') THEN try_cast(ref_date AS DATE) END AS ref_date,
       nullif(geo, '') AS geo,
       nullif(naics_code, '') AS naics_code,
       CASE WHEN feed = 'cpi' THEN 'cpi' ELSE nullif(signal_name, '') END AS signal_name,
       CASE WHEN regexp_full_match(figure, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(figure AS DOUBLE))
            THEN try_cast(figure AS DOUBLE) END AS signal_value,
       CASE WHEN feed = 'cpi' THEN 'statcan_18100004' ELSE nullif(source, '') END AS source,
       CASE WHEN regexp_full_match(pulled_at, ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})? *')
            THEN try_cast(trim(pulled_at) AS TIMESTAMP) END AS pulled_at
FROM (SELECT *, CASE WHEN feed = 'cpi' THEN cpi_value ELSE signal_value END AS figure FROM signal_landing)
