-- Staging rows kept out of the warehouse per reason and column.
WITH v AS (
WITH dup AS (SELECT EmployeeNumber FROM staff_snapshot WHERE EmployeeNumber IS NOT NULL GROUP BY ALL HAVING COUNT(*) > 1)
SELECT * FROM (
SELECT EmployeeNumber, 'null' AS reason, 'Age' AS column_name FROM staff_snapshot WHERE Age IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'Attrition' AS column_name FROM staff_snapshot WHERE Attrition IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'BusinessTravel' AS column_name FROM staff_snapshot WHERE BusinessTravel IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'DailyRate' AS column_name FROM staff_snapshot WHERE DailyRate IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'Department' AS column_name FROM staff_snapshot WHERE Department IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'DistanceFromHome' AS column_name FROM staff_snapshot WHERE DistanceFromHome IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'Education' AS column_name FROM staff_snapshot WHERE Education IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'EmployeeNumber' AS column_name FROM staff_snapshot WHERE EmployeeNumber IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'EnvironmentSatisfaction' AS column_name FROM staff_snapshot WHERE EnvironmentSatisfaction IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'Gender' AS column_name FROM staff_snapshot WHERE Gender IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'HourlyRate' AS column_name FROM staff_snapshot WHERE HourlyRate IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'JobInvolvement' AS column_name FROM staff_snapshot WHERE JobInvolvement IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'JobLevel' AS column_name FROM staff_snapshot WHERE JobLevel IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'JobRole' AS column_name FROM staff_snapshot WHERE JobRole IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'JobSatisfaction' AS column_name FROM staff_snapshot WHERE JobSatisfaction IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'MaritalStatus' AS column_name FROM staff_snapshot WHERE MaritalStatus IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'MonthlyIncome' AS column_name FROM staff_snapshot WHERE MonthlyIncome IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'MonthlyRate' AS column_name FROM staff_snapshot WHERE MonthlyRate IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'PercentSalaryHike' AS column_name FROM staff_snapshot WHERE PercentSalaryHike IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'StockOptionLevel' AS column_name FROM staff_snapshot WHERE StockOptionLevel IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'NumCompaniesWorked' AS column_name FROM staff_snapshot WHERE NumCompaniesWorked IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'TotalWorkingYears' AS column_name FROM staff_snapshot WHERE TotalWorkingYears IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'TrainingTimesLastYear' AS column_name FROM staff_snapshot WHERE TrainingTimesLastYear IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'OverTime' AS column_name FROM staff_snapshot WHERE OverTime IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'PerformanceRating' AS column_name FROM staff_snapshot WHERE PerformanceRating IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'RelationshipSatisfaction' AS column_name FROM staff_snapshot WHERE RelationshipSatisfaction IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'WorkLifeBalance' AS column_name FROM staff_snapshot WHERE WorkLifeBalance IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'YearsAtCompany' AS column_name FROM staff_snapshot WHERE YearsAtCompany IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'YearsInCurrentRole' AS column_name FROM staff_snapshot WHERE YearsInCurrentRole IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'YearsSinceLastPromotion' AS column_name FROM staff_snapshot WHERE YearsSinceLastPromotion IS NULL
UNION ALL
SELECT EmployeeNumber, 'null' AS reason, 'YearsWithCurrManager' AS column_name FROM staff_snapshot WHERE YearsWithCurrManager IS NULL
UNION ALL SELECT EmployeeNumber, 'duplicate', NULL FROM staff_snapshot WHERE EmployeeNumber IN (SELECT EmployeeNumber FROM dup)
UNION ALL SELECT EmployeeNumber, 'too_long', 'Attrition' FROM staff_snapshot WHERE length(trim(Attrition, ' ')) > 20
UNION ALL SELECT EmployeeNumber, 'too_long', 'BusinessTravel' FROM staff_snapshot WHERE length(trim(BusinessTravel, ' ')) > 50
UNION ALL SELECT EmployeeNumber, 'too_long', 'Department' FROM staff_snapshot WHERE length(trim(Department, ' ')) > 50
UNION ALL SELECT EmployeeNumber, 'too_long', 'EducationField' FROM staff_snapshot WHERE length(trim(EducationField, ' ')) > 50
UNION ALL SELECT EmployeeNumber, 'too_long', 'Gender' FROM staff_snapshot WHERE length(trim(Gender, ' ')) > 10
UNION ALL SELECT EmployeeNumber, 'too_long', 'JobRole' FROM staff_snapshot WHERE length(trim(JobRole, ' ')) > 50
UNION ALL SELECT EmployeeNumber, 'too_long', 'MaritalStatus' FROM staff_snapshot WHERE length(trim(MaritalStatus, ' ')) > 20
UNION ALL SELECT EmployeeNumber, 'too_long', 'OverTime' FROM staff_snapshot WHERE length(trim(OverTime, ' ')) > 5
)
)
SELECT reason, column_name, CAST(COUNT(*) AS BIGINT) AS rows FROM v GROUP BY ALL
ORDER BY rows DESC, reason, column_name
