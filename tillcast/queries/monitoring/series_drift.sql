-- Each series' recent and earlier error.
SELECT segment_id, geo, naics_code,
       count(pct_error) FILTER (recent) AS recent_rows, avg(pct_error) FILTER (recent) AS recent_mape,
       count(pct_error) FILTER (NOT recent) AS earlier_rows, avg(pct_error) FILTER (NOT recent) AS earlier_mape,
       coalesce(recent_mape > 5.616, false) AS degraded
FROM (SELECT *, ref_date >= max(ref_date) OVER () - INTERVAL 3 MONTH AS recent FROM prediction_history)
GROUP BY segment_id, geo, naics_code
