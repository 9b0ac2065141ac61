-- Headcount, leavers and exact rate per tenure band and overtime group.
WITH g AS (
  SELECT CASE WHEN f.YearsAtCompany <= 0 THEN '<1 year' WHEN f.YearsAtCompany <= 2 THEN '1-2 years'
    WHEN f.YearsAtCompany <= 5 THEN '3-5 years' WHEN f.YearsAtCompany <= 10 THEN '6-10 years' ELSE '10+ years' END AS tenure_band,
    CASE WHEN lower(trim(j.OverTime, ' ')) = 'yes' THEN 'Yes' WHEN lower(trim(j.OverTime, ' ')) = 'no' THEN 'No' ELSE j.OverTime END AS OverTime,
    COUNT(*) AS n, SUM(CASE WHEN lower(trim(f.Attrition, ' ')) = 'yes' THEN 1 ELSE 0 END) AS y
  FROM wh_fact_snapshot f JOIN wh_dim_job j ON f.job_key = j.job_key
  GROUP BY ALL
)
SELECT tenure_band, OverTime, CAST(n AS BIGINT) AS employees, CAST(y AS BIGINT) AS attrition_yes,
  CASE WHEN n > 0 THEN CAST(CAST((20000 * CAST(y AS HUGEINT) + n) // (2 * n) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS attrition_rate_pct
FROM g
