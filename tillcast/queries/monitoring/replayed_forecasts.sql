-- Each monthly run's forecasts from the pulls before its start, with the first figure that a later run had.
WITH runs AS (
    SELECT day::DATE AS run_date, timezone('UTC', timezone('America/Toronto', day + INTERVAL 6 HOUR)) AS start
    FROM generate_series(TIMESTAMP '2025-04-01', TIMESTAMP '2026-06-01', INTERVAL 1 MONTH) AS months(day)),
panels AS (
    SELECT run_date, segment_id, geo, naics_code, naics_encoded, geo_encoded, ref_date, value
    FROM ${bronze_retail} JOIN ${categories} USING (naics_code) JOIN ${provinces} USING (geo)
    JOIN runs ON pulled_at < start
    WHERE ref_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_date, segment_id, geo, naics_code, ref_date
        ORDER BY pulled_at DESC, value DESC NULLS LAST, status DESC NULLS LAST
    ) = 1 AND coalesce(status IN ('A', 'B', 'C', 'D', 'E'), true)),
vectors AS (
    SELECT run_date, segment_id, geo, naics_code, target_month,
           [back[1], back[2], back[3], back[6], back[12], round(list_avg(back[1:3]), 2), round(list_avg(back[1:6]), 2),
            month(target_month), naics_encoded, geo_encoded] AS x
    FROM (
        SELECT * EXCLUDE (ref_date, value), (max(ref_date) + INTERVAL 1 MONTH)::DATE AS target_month,
               list(value ORDER BY ref_date DESC) AS back
        FROM panels GROUP BY ALL)
    WHERE back[12] IS NOT NULL),
forecasts AS (
    SELECT run_date, segment_id, geo, naics_code, target_month, sum(leaf_values[leaf - 7]) AS predicted_value
    FROM (
        SELECT *,
               2 + ((x[places[1]] >= thresholds[1]) IS TRUE)::INT AS child,
               2 * child + ((x[places[child]] >= thresholds[child]) IS TRUE)::INT AS grandchild,
               2 * grandchild + ((x[places[grandchild]] >= thresholds[grandchild]) IS TRUE)::INT AS leaf
        FROM vectors, ${indexed_trees})
    GROUP BY ALL),
settled AS (
    SELECT made.*, min(later.run_date) AS settled_on, arg_min(later.value, later.run_date) AS actual_value
    FROM forecasts AS made
    LEFT JOIN panels AS later
        ON later.segment_id = made.segment_id AND later.geo = made.geo AND later.naics_code = made.naics_code
        AND later.ref_date = made.target_month AND later.run_date > made.run_date AND later.value IS NOT NULL
    GROUP BY ALL)
SELECT *, 100 * abs(actual_value - predicted_value) / nullif(actual_value, 0) AS pct_error FROM settled
