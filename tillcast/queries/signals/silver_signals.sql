-- Signals with each national row copied to the provinces.
SELECT * FROM ${bronze_signals} WHERE geo <> 'Canada'
UNION ALL
SELECT * REPLACE (unnest((SELECT list(geo) FROM ${provinces})) AS geo)
FROM ${bronze_signals} AS national
WHERE national.geo = 'Canada'
