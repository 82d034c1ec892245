-- For every freshness request, the latest silver and gold months from the pulls before its day, and their ages.
WITH requests AS (
    SELECT call_id, called_at::DATE AS day FROM ${distinct_calls} WHERE tool_name = 'get_data_freshness'),
panels AS (
    SELECT day, segment_id, geo, naics_code, ref_date, value
    FROM ${bronze_retail} JOIN ${categories} USING (naics_code) JOIN ${provinces} USING (geo)
    JOIN (SELECT DISTINCT day FROM requests) ON pulled_at < day
    WHERE ref_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY day, segment_id, geo, naics_code, ref_date
        ORDER BY pulled_at DESC, value DESC NULLS LAST, status DESC NULLS LAST
    ) = 1 AND coalesce(status IN ('A', 'B', 'C', 'D', 'E'), true)),
latest AS (
    SELECT day, max(ref_date) AS silver_latest, max(ref_date) FILTER (year_ago IS NOT NULL) AS gold_latest
    FROM (
        SELECT *, lag(value, 12) OVER (PARTITION BY day, segment_id, geo, naics_code ORDER BY ref_date) AS year_ago
        FROM panels)
    GROUP BY day)
SELECT call_id, silver_latest, gold_latest, date_diff('month', silver_latest, day)::INT AS silver_months_behind,
       date_diff('month', gold_latest, day)::INT AS gold_months_behind
FROM requests LEFT JOIN latest USING (day)
