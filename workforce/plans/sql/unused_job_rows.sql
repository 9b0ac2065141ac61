-- Job dimension rows that no fact row refers to.
SELECT job_key, Department, JobRole, JobLevel, OverTime
FROM wh_dim_job j
WHERE NOT EXISTS (SELECT 1 FROM wh_fact_snapshot f WHERE f.job_key = j.job_key)
