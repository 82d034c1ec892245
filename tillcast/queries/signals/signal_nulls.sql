-- How often each lagged signal is missing, and when it is present.
SELECT column_name, count(*) AS row_count, count(*) - count(figure) AS null_count,
       min(ref_date) FILTER (figure IS NOT NULL) AS first_date, max(ref_date) FILTER (figure IS NOT NULL) AS last_date
FROM ${enriched_features} UNPIVOT INCLUDE NULLS (figure FOR column_name IN (COLUMNS('_lag1$')))
GROUP BY column_name
