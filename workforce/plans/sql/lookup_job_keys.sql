-- Staging rows matched to the published job dimension on six cleaned attributes.
WITH c AS (
  SELECT EmployeeNumber, trim(Department, ' ') AS Department, trim(JobRole, ' ') AS JobRole, JobLevel,
    trim(BusinessTravel, ' ') AS BusinessTravel, CASE WHEN lower(trim(OverTime, ' ')) = 'yes' THEN 'Yes' WHEN lower(trim(OverTime, ' ')) = 'no' THEN 'No' ELSE trim(OverTime, ' ') END AS OverTime,
    NULLIF(trim(EducationField, ' '), '') AS EducationField
  FROM staff_snapshot
)
SELECT c.EmployeeNumber, j.job_key
FROM c JOIN wh_dim_job j ON c.Department = j.Department AND c.JobRole = j.JobRole
  AND c.JobLevel = j.JobLevel AND c.BusinessTravel = j.BusinessTravel AND c.OverTime = j.OverTime
  AND c.EducationField IS NOT DISTINCT FROM j.EducationField
