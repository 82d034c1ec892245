-- The silver panel with the months that exist only under an earlier code.
SELECT * FROM (
    SELECT * EXCLUDE (pulled_at) REPLACE (
               CASE naics_code WHEN '446' THEN '456' WHEN '447' THEN '457' WHEN '448' THEN '458' WHEN '452' THEN '455'
                    ELSE naics_code END AS naics_code
           ),
           pulls.naics_code AS original_code
    FROM ${usable_pulls} AS pulls
)
WHERE naics_code IN (SELECT naics_code FROM ${categories})
QUALIFY row_number() OVER (PARTITION BY segment_id, geo, naics_code, ref_date ORDER BY original_code <> naics_code) = 1
