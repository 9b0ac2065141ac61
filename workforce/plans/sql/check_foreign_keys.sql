-- Fact rows whose employee or job key has no dimension row.
SELECT snapshot_id, 'dim_employee' AS missing_from FROM wh_fact_snapshot f
WHERE NOT EXISTS (SELECT 1 FROM wh_dim_employee e WHERE e.employee_key = f.employee_key)
UNION ALL
SELECT snapshot_id, 'dim_job' FROM wh_fact_snapshot f
WHERE NOT EXISTS (SELECT 1 FROM wh_dim_job j WHERE j.job_key = f.job_key)
