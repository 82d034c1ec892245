-- Each month's pulls as one update, rejected whole if a row is dated after that month.
SELECT date_trunc('month', pulled_at)::DATE AS pull_month,
       count(*) AS input_rows,
       count(*) FILTER (ref_date > last_day(pulled_at)) AS future_rows,
       future_rows = 0 AS committed,
       CASE WHEN future_rows = 0 THEN count(*) FILTER (is_clean) ELSE 0 END AS stored_rows
FROM ${rule_checks}
WHERE pulled_at IS NOT NULL
GROUP BY pull_month
