-- Key values held by more than one row.
SELECT 'dim_job' AS table_name, 'job_key' AS key_column, CAST(job_key AS BIGINT) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM wh_dim_job GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_employee', 'employee_key', employee_key, COUNT(*) FROM wh_dim_employee GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL SELECT 'dim_employee', 'EmployeeNumber', EmployeeNumber, COUNT(*) FROM wh_dim_employee GROUP BY ALL HAVING COUNT(*) > 1
UNION ALL SELECT 'fact_employee_snapshot', 'snapshot_id', snapshot_id, COUNT(*) FROM wh_fact_snapshot GROUP BY ALL HAVING COUNT(*) > 1
