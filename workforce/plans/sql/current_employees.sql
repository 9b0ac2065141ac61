-- Fact rows whose outcome reads no in any case.
SELECT f.snapshot_id, f.employee_key, f.job_key, f.Attrition
FROM wh_fact_snapshot f
WHERE lower(trim(f.Attrition, ' ')) = 'no'
