-- Null count of every required staging column.
SELECT 'Age' AS column_name, CAST(COUNT(*) - COUNT(Age) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'Attrition' AS column_name, CAST(COUNT(*) - COUNT(Attrition) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'BusinessTravel' AS column_name, CAST(COUNT(*) - COUNT(BusinessTravel) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'DailyRate' AS column_name, CAST(COUNT(*) - COUNT(DailyRate) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'Department' AS column_name, CAST(COUNT(*) - COUNT(Department) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'DistanceFromHome' AS column_name, CAST(COUNT(*) - COUNT(DistanceFromHome) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'Education' AS column_name, CAST(COUNT(*) - COUNT(Education) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'EmployeeNumber' AS column_name, CAST(COUNT(*) - COUNT(EmployeeNumber) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'EnvironmentSatisfaction' AS column_name, CAST(COUNT(*) - COUNT(EnvironmentSatisfaction) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'Gender' AS column_name, CAST(COUNT(*) - COUNT(Gender) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'HourlyRate' AS column_name, CAST(COUNT(*) - COUNT(HourlyRate) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'JobInvolvement' AS column_name, CAST(COUNT(*) - COUNT(JobInvolvement) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'JobLevel' AS column_name, CAST(COUNT(*) - COUNT(JobLevel) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'JobRole' AS column_name, CAST(COUNT(*) - COUNT(JobRole) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'JobSatisfaction' AS column_name, CAST(COUNT(*) - COUNT(JobSatisfaction) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'MaritalStatus' AS column_name, CAST(COUNT(*) - COUNT(MaritalStatus) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'MonthlyIncome' AS column_name, CAST(COUNT(*) - COUNT(MonthlyIncome) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'MonthlyRate' AS column_name, CAST(COUNT(*) - COUNT(MonthlyRate) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'PercentSalaryHike' AS column_name, CAST(COUNT(*) - COUNT(PercentSalaryHike) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'StockOptionLevel' AS column_name, CAST(COUNT(*) - COUNT(StockOptionLevel) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'NumCompaniesWorked' AS column_name, CAST(COUNT(*) - COUNT(NumCompaniesWorked) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'TotalWorkingYears' AS column_name, CAST(COUNT(*) - COUNT(TotalWorkingYears) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'TrainingTimesLastYear' AS column_name, CAST(COUNT(*) - COUNT(TrainingTimesLastYear) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'OverTime' AS column_name, CAST(COUNT(*) - COUNT(OverTime) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'PerformanceRating' AS column_name, CAST(COUNT(*) - COUNT(PerformanceRating) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'RelationshipSatisfaction' AS column_name, CAST(COUNT(*) - COUNT(RelationshipSatisfaction) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'WorkLifeBalance' AS column_name, CAST(COUNT(*) - COUNT(WorkLifeBalance) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'YearsAtCompany' AS column_name, CAST(COUNT(*) - COUNT(YearsAtCompany) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'YearsInCurrentRole' AS column_name, CAST(COUNT(*) - COUNT(YearsInCurrentRole) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'YearsSinceLastPromotion' AS column_name, CAST(COUNT(*) - COUNT(YearsSinceLastPromotion) AS BIGINT) AS violations FROM staff_snapshot
UNION ALL
SELECT 'YearsWithCurrManager' AS column_name, CAST(COUNT(*) - COUNT(YearsWithCurrManager) AS BIGINT) AS violations FROM staff_snapshot
