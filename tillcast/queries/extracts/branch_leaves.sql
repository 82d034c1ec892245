-- The row with the longest code in each branch, place and month.
SELECT *, length(naics_code)::INT AS naics_len, left(naics_code, 3) AS naics_3
FROM ${collected_retail}
WHERE geo IS NOT NULL AND ref_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY segment_id, geo, ref_date, naics_3
    ORDER BY naics_len DESC, naics_code DESC, value DESC NULLS LAST, status DESC NULLS LAST,
             naics_description DESC NULLS LAST, source_table DESC
) = 1
