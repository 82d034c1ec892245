-- All overrides and those that wait for an actual.
SELECT count(*) AS total, count(*) - count(actual_value) AS pending, pending > 0 AS needs_scoring
FROM forecast_overrides
