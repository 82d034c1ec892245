-- Collected sales summed by three-digit branch.
SELECT segment_id, geo, ref_date, left(naics_code, 3) AS naics_3, coalesce(sum(value), 0) AS value
FROM ${collected_retail}
WHERE geo IS NOT NULL AND ref_date IS NOT NULL
GROUP BY ALL
