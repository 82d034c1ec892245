-- Feature rows before and after signals are added.
SELECT (SELECT count(*) FROM ${gold_features}) AS rows_before, count(*) AS rows_after, 12 AS columns_added,
       count(coalesce(*COLUMNS('_lag1$'))) AS rows_with_signal
FROM ${enriched_features}
