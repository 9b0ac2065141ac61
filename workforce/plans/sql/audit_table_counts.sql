-- Rows in each warehouse table.
SELECT 'dim_employee' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows FROM wh_dim_employee
UNION ALL SELECT 'dim_job', COUNT(*) FROM wh_dim_job
UNION ALL SELECT 'fact_employee_snapshot', COUNT(*) FROM wh_fact_snapshot
