-- Fact rows that match both dimensions, with employee and job attributes.
SELECT f.snapshot_id, e.EmployeeNumber, e.Age, e.Gender, e.MaritalStatus,
  j.Department, j.JobRole, j.JobLevel, j.BusinessTravel, j.OverTime, j.EducationField,
  f.Attrition, f.MonthlyIncome, f.YearsAtCompany, f.JobSatisfaction, f.WorkLifeBalance,
  f.EnvironmentSatisfaction
FROM wh_fact_snapshot f JOIN wh_dim_job j ON f.job_key = j.job_key JOIN wh_dim_employee e ON f.employee_key = e.employee_key
