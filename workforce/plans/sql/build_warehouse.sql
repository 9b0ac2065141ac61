-- Rule violations that block a strict warehouse rebuild.
SELECT * FROM (
SELECT 'not_null' AS rule, 'Age' AS column_name, CAST(COUNT(*) - COUNT(Age) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'Attrition' AS column_name, CAST(COUNT(*) - COUNT(Attrition) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'BusinessTravel' AS column_name, CAST(COUNT(*) - COUNT(BusinessTravel) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'DailyRate' AS column_name, CAST(COUNT(*) - COUNT(DailyRate) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'Department' AS column_name, CAST(COUNT(*) - COUNT(Department) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'DistanceFromHome' AS column_name, CAST(COUNT(*) - COUNT(DistanceFromHome) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'Education' AS column_name, CAST(COUNT(*) - COUNT(Education) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'EmployeeNumber' AS column_name, CAST(COUNT(*) - COUNT(EmployeeNumber) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'EnvironmentSatisfaction' AS column_name, CAST(COUNT(*) - COUNT(EnvironmentSatisfaction) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'Gender' AS column_name, CAST(COUNT(*) - COUNT(Gender) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'HourlyRate' AS column_name, CAST(COUNT(*) - COUNT(HourlyRate) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'JobInvolvement' AS column_name, CAST(COUNT(*) - COUNT(JobInvolvement) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'JobLevel' AS column_name, CAST(COUNT(*) - COUNT(JobLevel) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'JobRole' AS column_name, CAST(COUNT(*) - COUNT(JobRole) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'JobSatisfaction' AS column_name, CAST(COUNT(*) - COUNT(JobSatisfaction) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'MaritalStatus' AS column_name, CAST(COUNT(*) - COUNT(MaritalStatus) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'MonthlyIncome' AS column_name, CAST(COUNT(*) - COUNT(MonthlyIncome) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'MonthlyRate' AS column_name, CAST(COUNT(*) - COUNT(MonthlyRate) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'PercentSalaryHike' AS column_name, CAST(COUNT(*) - COUNT(PercentSalaryHike) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'StockOptionLevel' AS column_name, CAST(COUNT(*) - COUNT(StockOptionLevel) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'NumCompaniesWorked' AS column_name, CAST(COUNT(*) - COUNT(NumCompaniesWorked) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'TotalWorkingYears' AS column_name, CAST(COUNT(*) - COUNT(TotalWorkingYears) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'TrainingTimesLastYear' AS column_name, CAST(COUNT(*) - COUNT(TrainingTimesLastYear) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'OverTime' AS column_name, CAST(COUNT(*) - COUNT(OverTime) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'PerformanceRating' AS column_name, CAST(COUNT(*) - COUNT(PerformanceRating) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'RelationshipSatisfaction' AS column_name, CAST(COUNT(*) - COUNT(RelationshipSatisfaction) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'WorkLifeBalance' AS column_name, CAST(COUNT(*) - COUNT(WorkLifeBalance) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'YearsAtCompany' AS column_name, CAST(COUNT(*) - COUNT(YearsAtCompany) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'YearsInCurrentRole' AS column_name, CAST(COUNT(*) - COUNT(YearsInCurrentRole) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'YearsSinceLastPromotion' AS column_name, CAST(COUNT(*) - COUNT(YearsSinceLastPromotion) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'not_null' AS rule, 'YearsWithCurrManager' AS column_name, CAST(COUNT(*) - COUNT(YearsWithCurrManager) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL SELECT 'unique', 'EmployeeNumber', (SELECT COUNT(*) FROM (SELECT EmployeeNumber FROM staff_snapshot WHERE EmployeeNumber IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1))
UNION ALL SELECT 'length', 'Attrition', SUM(CASE WHEN length(trim(Attrition, ' ')) > 20 THEN 1 ELSE 0 END) FROM staff_snapshot
UNION ALL SELECT 'length', 'BusinessTravel', SUM(CASE WHEN length(trim(BusinessTravel, ' ')) > 50 THEN 1 ELSE 0 END) FROM staff_snapshot
UNION ALL SELECT 'length', 'Department', SUM(CASE WHEN length(trim(Department, ' ')) > 50 THEN 1 ELSE 0 END) FROM staff_snapshot
UNION ALL SELECT 'length', 'EducationField', SUM(CASE WHEN length(trim(EducationField, ' ')) > 50 THEN 1 ELSE 0 END) FROM staff_snapshot
UNION ALL SELECT 'length', 'Gender', SUM(CASE WHEN length(trim(Gender, ' ')) > 10 THEN 1 ELSE 0 END) FROM staff_snapshot
UNION ALL SELECT 'length', 'JobRole', SUM(CASE WHEN length(trim(JobRole, ' ')) > 50 THEN 1 ELSE 0 END) FROM staff_snapshot
UNION ALL SELECT 'length', 'MaritalStatus', SUM(CASE WHEN length(trim(MaritalStatus, ' ')) > 20 THEN 1 ELSE 0 END) FROM staff_snapshot
UNION ALL SELECT 'length', 'OverTime', SUM(CASE WHEN length(trim(OverTime, ' ')) > 5 THEN 1 ELSE 0 END) FROM staff_snapshot
) WHERE violations > 0
