-- Headcount, leavers and exact rate over every fact row.
WITH g AS (SELECT COUNT(*) AS n, SUM(CASE WHEN lower(trim(Attrition, ' ')) = 'yes' THEN 1 ELSE 0 END) AS y FROM wh_fact_snapshot)
SELECT CAST(n AS BIGINT) AS total_employees, CAST(y AS BIGINT) AS attrition_yes,
  CASE WHEN n > 0 THEN CAST(CAST((20000 * CAST(y AS HUGEINT) + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS attrition_rate_pct
FROM g
