-- Overall attrition with exact means of income, tenure, work-life balance and job satisfaction.
WITH g AS (
  SELECT COUNT(*) AS n, SUM(CASE WHEN lower(trim(Attrition, ' ')) = 'yes' THEN 1 ELSE 0 END) AS y,
    SUM(MonthlyIncome) AS s1, COUNT(MonthlyIncome) AS c1,
    SUM(YearsAtCompany) AS s2, COUNT(YearsAtCompany) AS c2,
    SUM(WorkLifeBalance) AS s3, COUNT(WorkLifeBalance) AS c3,
    SUM(JobSatisfaction) AS s4, COUNT(JobSatisfaction) AS c4
  FROM wh_fact_snapshot
)
SELECT CAST(n AS BIGINT) AS total_employees, CAST(y AS BIGINT) AS attrition_yes,
  CASE WHEN n > 0 THEN CAST(CAST((20000 * CAST(y AS HUGEINT) + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS attrition_rate_pct,
  CASE WHEN c1 > 0 THEN CAST(CAST(sign(s1) * ((200 * abs(CAST(s1 AS HUGEINT)) + c1) // (2 * c1)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_monthly_income,
  CASE WHEN c2 > 0 THEN CAST(CAST(sign(s2) * ((200 * abs(CAST(s2 AS HUGEINT)) + c2) // (2 * c2)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_years_at_company,
  CASE WHEN c3 > 0 THEN CAST(CAST(sign(s3) * ((200 * abs(CAST(s3 AS HUGEINT)) + c3) // (2 * c3)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_worklife_balance,
  CASE WHEN c4 > 0 THEN CAST(CAST(sign(s4) * ((200 * abs(CAST(s4 AS HUGEINT)) + c4) // (2 * c4)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) END AS avg_job_satisfaction
FROM g
