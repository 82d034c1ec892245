-- Geographies by their number of suppressed rows.
SELECT row_number() OVER (ORDER BY suppressed_rows DESC, geo NULLS LAST)::INT AS position,
       *, suppressed_rows / total_rows AS suppressed_share
FROM (
    SELECT geo, count(*) FILTER (status = 'x') AS suppressed_rows, count(*) AS total_rows
    FROM ${bronze_retail}
    GROUP BY geo
)
WHERE suppressed_rows > 0
