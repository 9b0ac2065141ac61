-- Warehouse sizes, fact outcome values, repeated keys and orphaned fact rows.
SELECT 'table_rows' AS "check", 'dim_employee' AS item, CAST(COUNT(*) AS BIGINT) AS value FROM wh_dim_employee
UNION ALL SELECT 'table_rows', 'dim_job', COUNT(*) FROM wh_dim_job
UNION ALL SELECT 'table_rows', 'fact_employee_snapshot', COUNT(*) FROM wh_fact_snapshot
UNION ALL SELECT 'attrition', Attrition, COUNT(*) FROM wh_fact_snapshot GROUP BY Attrition
UNION ALL SELECT 'duplicate_keys', 'dim_job.job_key', (SELECT COUNT(*) FROM (SELECT job_key FROM wh_dim_job GROUP BY ALL HAVING COUNT(*) > 1))
UNION ALL SELECT 'duplicate_keys', 'dim_employee.employee_key', (SELECT COUNT(*) FROM (SELECT employee_key FROM wh_dim_employee GROUP BY ALL HAVING COUNT(*) > 1))
UNION ALL SELECT 'duplicate_keys', 'dim_employee.EmployeeNumber', (SELECT COUNT(*) FROM (SELECT EmployeeNumber FROM wh_dim_employee GROUP BY ALL HAVING COUNT(*) > 1))
UNION ALL SELECT 'duplicate_keys', 'fact_employee_snapshot.snapshot_id', (SELECT COUNT(*) FROM (SELECT snapshot_id FROM wh_fact_snapshot GROUP BY ALL HAVING COUNT(*) > 1))
UNION ALL SELECT 'orphans', 'dim_employee', (SELECT COUNT(*) FROM wh_fact_snapshot f WHERE NOT EXISTS (SELECT 1 FROM wh_dim_employee e WHERE e.employee_key = f.employee_key))
UNION ALL SELECT 'orphans', 'dim_job', (SELECT COUNT(*) FROM wh_fact_snapshot f WHERE NOT EXISTS (SELECT 1 FROM wh_dim_job j WHERE j.job_key = f.job_key))
