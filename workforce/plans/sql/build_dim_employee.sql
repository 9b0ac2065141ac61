-- Employee dimension from valid staging rows, keyed in employee-number order.
WITH dup AS (
  SELECT EmployeeNumber FROM staff_snapshot WHERE EmployeeNumber IS NOT NULL
  GROUP BY ALL HAVING COUNT(*) > 1
), valid AS (
  SELECT Age, CASE WHEN lower(trim(Attrition, ' ')) = 'yes' THEN 'Yes' WHEN lower(trim(Attrition, ' ')) = 'no' THEN 'No' ELSE trim(Attrition, ' ') END AS Attrition, trim(BusinessTravel, ' ') AS BusinessTravel, DailyRate, trim(Department, ' ') AS Department, DistanceFromHome, Education, NULLIF(trim(EducationField, ' '), '') AS EducationField, EmployeeCount, EmployeeNumber, EnvironmentSatisfaction, trim(Gender, ' ') AS Gender, HourlyRate, JobInvolvement, JobLevel, trim(JobRole, ' ') AS JobRole, JobSatisfaction, trim(MaritalStatus, ' ') AS MaritalStatus, MonthlyIncome, MonthlyRate, PercentSalaryHike, StockOptionLevel, NumCompaniesWorked, TotalWorkingYears, TrainingTimesLastYear, Over18, CASE WHEN lower(trim(OverTime, ' ')) = 'yes' THEN 'Yes' WHEN lower(trim(OverTime, ' ')) = 'no' THEN 'No' ELSE trim(OverTime, ' ') END AS OverTime, PerformanceRating, RelationshipSatisfaction, StandardHours, WorkLifeBalance, YearsAtCompany, YearsInCurrentRole, YearsSinceLastPromotion, YearsWithCurrManager
  FROM staff_snapshot
  WHERE Age IS NOT NULL AND Attrition IS NOT NULL AND BusinessTravel IS NOT NULL AND DailyRate IS NOT NULL AND Department IS NOT NULL AND DistanceFromHome IS NOT NULL AND Education IS NOT NULL AND EmployeeNumber IS NOT NULL AND EnvironmentSatisfaction IS NOT NULL AND Gender IS NOT NULL AND HourlyRate IS NOT NULL AND JobInvolvement IS NOT NULL AND JobLevel IS NOT NULL AND JobRole IS NOT NULL AND JobSatisfaction IS NOT NULL AND MaritalStatus IS NOT NULL AND MonthlyIncome IS NOT NULL AND MonthlyRate IS NOT NULL AND PercentSalaryHike IS NOT NULL AND StockOptionLevel IS NOT NULL AND NumCompaniesWorked IS NOT NULL AND TotalWorkingYears IS NOT NULL AND TrainingTimesLastYear IS NOT NULL AND OverTime IS NOT NULL AND PerformanceRating IS NOT NULL AND RelationshipSatisfaction IS NOT NULL AND WorkLifeBalance IS NOT NULL AND YearsAtCompany IS NOT NULL AND YearsInCurrentRole IS NOT NULL AND YearsSinceLastPromotion IS NOT NULL AND YearsWithCurrManager IS NOT NULL AND coalesce(length(trim(Attrition, ' ')) <= 20, true) AND coalesce(length(trim(BusinessTravel, ' ')) <= 50, true) AND coalesce(length(trim(Department, ' ')) <= 50, true) AND coalesce(length(trim(EducationField, ' ')) <= 50, true) AND coalesce(length(trim(Gender, ' ')) <= 10, true) AND coalesce(length(trim(JobRole, ' ')) <= 50, true) AND coalesce(length(trim(MaritalStatus, ' ')) <= 20, true) AND coalesce(length(trim(OverTime, ' ')) <= 5, true) AND EmployeeNumber NOT IN (SELECT EmployeeNumber FROM dup)
), keyed AS (
  SELECT *, CAST(row_number() OVER (ORDER BY EmployeeNumber) AS BIGINT) AS employee_key FROM valid
), jobs AS (
  SELECT *, CAST(row_number() OVER (ORDER BY Department NULLS FIRST, JobRole NULLS FIRST, JobLevel NULLS FIRST, BusinessTravel NULLS FIRST, OverTime NULLS FIRST, EducationField NULLS FIRST) AS BIGINT) AS job_key
  FROM (SELECT DISTINCT Department, JobRole, JobLevel, BusinessTravel, OverTime, EducationField FROM valid)
)
SELECT employee_key, EmployeeNumber, Age, Gender, MaritalStatus, DistanceFromHome, Education,
  NumCompaniesWorked, TotalWorkingYears
FROM keyed
