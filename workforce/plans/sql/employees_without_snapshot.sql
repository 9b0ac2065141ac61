-- Employee dimension rows that have no fact row.
SELECT employee_key, EmployeeNumber
FROM wh_dim_employee e
WHERE NOT EXISTS (SELECT 1 FROM wh_fact_snapshot f WHERE f.employee_key = e.employee_key)
