-- Each override with the actual that is known now.
SELECT override_id, override_value, known AS actual_value,
       100 * abs(known - override_value) / nullif(known, 0) AS pct_error, outcome
FROM (
    SELECT override_id, override_value, coalesce(actual_value, value) AS known,
           CASE WHEN actual_value IS NOT NULL THEN 'settled' WHEN value IS NOT NULL THEN 'scored' ELSE 'pending' END
               AS outcome
    FROM forecast_overrides LEFT JOIN ${silver_retail} USING (segment_id, ref_date, geo, naics_code)
)
