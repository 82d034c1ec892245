-- Backtest error overall, out of sample, by category and by province.
SELECT scope, group_name, count(*) AS prediction_count, count(DISTINCT ref_date) AS month_count,
       round(avg(pct_error), 2) AS mape_pct
FROM (
    SELECT ref_date, pct_error, unnest(['overall', 'out_of_sample', 'category', 'geo']) AS scope,
           unnest(['all', 'all', category_name, geo]) AS group_name
    FROM ${backtest_rows}
)
WHERE scope <> 'out_of_sample' OR ref_date >= DATE '2025-03-01'
GROUP BY ALL
