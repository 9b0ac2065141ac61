-- Per department and tenure band.
WITH g AS (
  SELECT j.Department AS Department, CASE WHEN YearsAtCompany <= 0 THEN '<1 year' WHEN YearsAtCompany <= 2 THEN '1-2 years' WHEN YearsAtCompany <= 5 THEN '3-5 years' WHEN YearsAtCompany <= 10 THEN '6-10 years' ELSE '10+ years' END AS tenure_band, COUNT(*) AS employees, SUM(CASE WHEN lower(trim(Attrition, ' ')) = 'yes' THEN 1 ELSE 0 END) AS attrition_yes
  FROM wh_fact_snapshot f JOIN wh_dim_job j ON f.job_key = j.job_key
  GROUP BY ALL
)
SELECT Department, tenure_band, CAST(employees AS BIGINT) AS employees, CAST(attrition_yes AS BIGINT) AS attrition_yes,
  CASE WHEN employees > 0 THEN CAST(CAST((20000 * CAST(attrition_yes AS HUGEINT) + employees) // (2 * employees) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS attrition_rate_pct
FROM g 
