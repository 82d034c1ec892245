-- The newest pull of each month of any code in the forecast provinces, if it is usable.
SELECT * EXCLUDE (source_table)
FROM ${bronze_retail}
WHERE ref_date IS NOT NULL AND geo IN (SELECT geo FROM ${provinces})
QUALIFY row_number() OVER (
    PARTITION BY segment_id, geo, naics_code, ref_date
    ORDER BY pulled_at DESC NULLS LAST, value DESC NULLS LAST, status DESC NULLS LAST, naics_description DESC NULLS LAST
) = 1 AND coalesce(status IN ('A', 'B', 'C', 'D', 'E'), true)
