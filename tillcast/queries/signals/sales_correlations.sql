-- The correlation of sales with the main lags and the price signals.
SELECT column_name, count(figure) AS pair_count, nullif(corr(figure, sales), 'NaN') AS correlation
FROM (
    SELECT *, value AS sales
    FROM ${enriched_features}
    WHERE value + lag_12m + cpi_lag1 + gas_price_cents_per_litre_lag1 IS NOT NULL
) UNPIVOT INCLUDE NULLS (figure FOR column_name IN (value, lag_1m, lag_12m, cpi_lag1, gas_price_cents_per_litre_lag1))
GROUP BY column_name
