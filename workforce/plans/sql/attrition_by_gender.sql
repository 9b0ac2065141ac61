-- Per gender as stored.
WITH g AS (
  SELECT e.Gender AS Gender, COUNT(*) AS employees, SUM(CASE WHEN lower(trim(Attrition, ' ')) = 'yes' THEN 1 ELSE 0 END) AS attrition_yes
  FROM wh_fact_snapshot f JOIN wh_dim_employee e ON f.employee_key = e.employee_key
  GROUP BY ALL
)
SELECT Gender, CAST(employees AS BIGINT) AS employees, CAST(attrition_yes AS BIGINT) AS attrition_yes,
  CASE WHEN employees > 0 THEN CAST(CAST((20000 * CAST(attrition_yes AS HUGEINT) + employees) // (2 * employees) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(5,2)) END AS attrition_rate_pct
FROM g 
