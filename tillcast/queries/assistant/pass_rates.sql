-- The pass rate of each evaluation tier.
SELECT tier, count(*) FILTER (graded.passed) AS passed, count(*) AS total,
       round(1000 * count(*) FILTER (graded.passed) / count(*)) / 10 AS pass_pct
FROM ${answer_grades} AS graded
GROUP BY tier
