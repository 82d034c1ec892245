-- Known values, distinct codes and dates of the most detailed rows.
SELECT CASE WHEN grouping(geo) = 1 THEN 'all' ELSE 'geo' END AS scope,
       coalesce(geo, 'all') AS geo,
       count(value) AS value_count, count(DISTINCT naics_code) AS code_count,
       min(ref_date) AS first_date, max(ref_date) AS last_date
FROM ${branch_leaves} AS leaves
GROUP BY ROLLUP (leaves.geo)
