-- Headcount, leavers and exact rate per monthly income band over every fact row.
WITH g AS (
  SELECT CASE WHEN f.MonthlyIncome IS NULL THEN 'unknown' WHEN f.MonthlyIncome <= 2999 THEN '<3000'
    WHEN f.MonthlyIncome <= 4999 THEN '3000-4999' WHEN f.MonthlyIncome <= 9999 THEN '5000-9999'
    ELSE '10000+' END AS income_band,
    COUNT(*) AS n, SUM(CASE WHEN lower(trim(f.Attrition, ' ')) = 'yes' THEN 1 ELSE 0 END) AS y
  FROM wh_fact_snapshot f
  GROUP BY ALL
)
SELECT income_band, CAST(n AS BIGINT) AS employees, CAST(y AS BIGINT) AS attrition_yes,
  CASE WHEN n > 0 THEN CAST(CAST((20000 * CAST(y AS HUGEINT) + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS attrition_rate_pct
FROM g
