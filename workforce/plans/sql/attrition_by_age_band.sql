-- Headcount, leavers and exact rate per age band of the employee dimension.
WITH g AS (
  SELECT CASE WHEN e.Age IS NULL THEN 'unknown' WHEN e.Age <= 24 THEN '<25' WHEN e.Age <= 34 THEN '25-34'
    WHEN e.Age <= 44 THEN '35-44' WHEN e.Age <= 54 THEN '45-54' ELSE '55+' END AS age_band,
    COUNT(*) AS n, SUM(CASE WHEN lower(trim(f.Attrition, ' ')) = 'yes' THEN 1 ELSE 0 END) AS y
  FROM wh_fact_snapshot f JOIN wh_dim_employee e ON f.employee_key = e.employee_key
  GROUP BY ALL
)
SELECT age_band, CAST(n AS BIGINT) AS employees, CAST(y AS BIGINT) AS attrition_yes,
  CASE WHEN n > 0 THEN CAST(CAST((20000 * CAST(y AS HUGEINT) + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS attrition_rate_pct
FROM g
