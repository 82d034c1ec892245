-- How many rows each rule checked and rejected.
SELECT rule_name, 'bronze' AS stage, count(*) AS checked_rows, count(*) FILTER (NOT met) AS failed_rows
FROM ${rule_checks}
     UNPIVOT (met FOR rule_name IN (valid_date, no_future_dates, positive_or_suppressed, known_geography))
GROUP BY rule_name
UNION ALL
SELECT rule_name, 'silver', count(*) FILTER (is_clean AND no_future_dates),
       count(*) FILTER (is_clean AND no_future_dates AND NOT met)
FROM ${rule_checks} UNPIVOT (met FOR rule_name IN (target_categories, major_provinces, clean_status))
GROUP BY rule_name
