-- The clean rows that also meet the three silver rules, revisions included.
SELECT segment_id, ref_date, geo, naics_code, naics_description, value, status
FROM ${rule_checks}
WHERE is_clean AND target_categories AND major_provinces AND clean_status
