-- The bronze rows that meet the three dropping rules.
SELECT segment_id, ref_date, geo, naics_code, naics_description, value, status, source_table, pulled_at
FROM ${rule_checks}
WHERE is_clean
