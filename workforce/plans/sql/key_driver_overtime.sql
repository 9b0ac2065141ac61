-- Overtime groups with exact mean job satisfaction and work-life balance.
WITH g AS (
  SELECT CASE WHEN lower(trim(OverTime, ' ')) = 'yes' THEN 'Yes' WHEN lower(trim(OverTime, ' ')) = 'no' THEN 'No' ELSE OverTime END AS OverTime, COUNT(*) AS n, SUM(CASE WHEN lower(trim(Attrition, ' ')) = 'yes' THEN 1 ELSE 0 END) AS y,
    SUM(JobSatisfaction) AS s1, COUNT(JobSatisfaction) AS c1,
    SUM(WorkLifeBalance) AS s2, COUNT(WorkLifeBalance) AS c2
  FROM wh_fact_snapshot f JOIN wh_dim_job j ON f.job_key = j.job_key
  GROUP BY ALL
)
SELECT OverTime, CAST(n AS BIGINT) AS employees, CAST(y AS BIGINT) AS attrition_yes,
  CASE WHEN n > 0 THEN CAST(CAST((20000 * CAST(y AS HUGEINT) + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS attrition_rate_pct,
  CASE WHEN c1 > 0 THEN CAST(CAST(sign(s1) * ((200 * abs(CAST(s1 AS HUGEINT)) + c1) // (2 * c1)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_job_satisfaction,
  CASE WHEN c2 > 0 THEN CAST(CAST(sign(s2) * ((200 * abs(CAST(s2 AS HUGEINT)) + c2) // (2 * c2)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END AS avg_worklife_balance
FROM g
