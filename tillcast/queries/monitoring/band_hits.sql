-- Actuals below, inside and above their error band.
SELECT naics_code, geo,
       count(*) FILTER (side = 'below') AS below_rows,
       count(*) FILTER (side = 'inside') AS inside_rows,
       count(*) FILTER (side = 'above') AS above_rows,
       inside_rows / count(*) AS coverage
FROM (
    SELECT naics_code, geo,
           CASE WHEN actual_value < predicted_value * (1 - width) THEN 'below'
                WHEN actual_value > predicted_value * (1 + width) THEN 'above'
                ELSE 'inside' END AS side
    FROM ${backtest_rows} JOIN ${band_widths} USING (naics_code)
    WHERE actual_value IS NOT NULL
)
GROUP BY naics_code, geo
