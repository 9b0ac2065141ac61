-- Per staging column, landed values that do not fit its type or declared length.
SELECT 'Age' AS column_name, CAST(SUM(CASE WHEN Age IS NULL OR (regexp_full_match(trim(Age, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(Age, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'Attrition' AS column_name, CAST(SUM(CASE WHEN Attrition IS NULL OR length(Attrition) <= 20 THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'BusinessTravel' AS column_name, CAST(SUM(CASE WHEN BusinessTravel IS NULL OR length(BusinessTravel) <= 50 THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'DailyRate' AS column_name, CAST(SUM(CASE WHEN DailyRate IS NULL OR (regexp_full_match(trim(DailyRate, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(DailyRate, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'Department' AS column_name, CAST(SUM(CASE WHEN Department IS NULL OR length(Department) <= 50 THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'DistanceFromHome' AS column_name, CAST(SUM(CASE WHEN DistanceFromHome IS NULL OR (regexp_full_match(trim(DistanceFromHome, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(DistanceFromHome, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'Education' AS column_name, CAST(SUM(CASE WHEN Education IS NULL OR (regexp_full_match(trim(Education, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(Education, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'EducationField' AS column_name, CAST(SUM(CASE WHEN EducationField IS NULL OR length(EducationField) <= 50 THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'EmployeeCount' AS column_name, CAST(SUM(CASE WHEN EmployeeCount IS NULL OR (regexp_full_match(trim(EmployeeCount, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(EmployeeCount, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'EmployeeNumber' AS column_name, CAST(SUM(CASE WHEN EmployeeNumber IS NULL OR (regexp_full_match(trim(EmployeeNumber, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(EmployeeNumber, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'EnvironmentSatisfaction' AS column_name, CAST(SUM(CASE WHEN EnvironmentSatisfaction IS NULL OR (regexp_full_match(trim(EnvironmentSatisfaction, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(EnvironmentSatisfaction, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'Gender' AS column_name, CAST(SUM(CASE WHEN Gender IS NULL OR length(Gender) <= 10 THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'HourlyRate' AS column_name, CAST(SUM(CASE WHEN HourlyRate IS NULL OR (regexp_full_match(trim(HourlyRate, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(HourlyRate, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'JobInvolvement' AS column_name, CAST(SUM(CASE WHEN JobInvolvement IS NULL OR (regexp_full_match(trim(JobInvolvement, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(JobInvolvement, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'JobLevel' AS column_name, CAST(SUM(CASE WHEN JobLevel IS NULL OR (regexp_full_match(trim(JobLevel, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(JobLevel, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'JobRole' AS column_name, CAST(SUM(CASE WHEN JobRole IS NULL OR length(JobRole) <= 50 THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'JobSatisfaction' AS column_name, CAST(SUM(CASE WHEN JobSatisfaction IS NULL OR (regexp_full_match(trim(JobSatisfaction, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(JobSatisfaction, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'MaritalStatus' AS column_name, CAST(SUM(CASE WHEN MaritalStatus IS NULL OR length(MaritalStatus) <= 20 THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'MonthlyIncome' AS column_name, CAST(SUM(CASE WHEN MonthlyIncome IS NULL OR (regexp_full_match(trim(MonthlyIncome, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(MonthlyIncome, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'MonthlyRate' AS column_name, CAST(SUM(CASE WHEN MonthlyRate IS NULL OR (regexp_full_match(trim(MonthlyRate, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(MonthlyRate, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'PercentSalaryHike' AS column_name, CAST(SUM(CASE WHEN PercentSalaryHike IS NULL OR (regexp_full_match(trim(PercentSalaryHike, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(PercentSalaryHike, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'StockOptionLevel' AS column_name, CAST(SUM(CASE WHEN StockOptionLevel IS NULL OR (regexp_full_match(trim(StockOptionLevel, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(StockOptionLevel, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'NumCompaniesWorked' AS column_name, CAST(SUM(CASE WHEN NumCompaniesWorked IS NULL OR (regexp_full_match(trim(NumCompaniesWorked, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(NumCompaniesWorked, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'TotalWorkingYears' AS column_name, CAST(SUM(CASE WHEN TotalWorkingYears IS NULL OR (regexp_full_match(trim(TotalWorkingYears, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(TotalWorkingYears, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'TrainingTimesLastYear' AS column_name, CAST(SUM(CASE WHEN TrainingTimesLastYear IS NULL OR (regexp_full_match(trim(TrainingTimesLastYear, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(TrainingTimesLastYear, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'Over18' AS column_name, CAST(SUM(CASE WHEN Over18 IS NULL OR length(Over18) <= 5 THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'OverTime' AS column_name, CAST(SUM(CASE WHEN OverTime IS NULL OR length(OverTime) <= 5 THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'PerformanceRating' AS column_name, CAST(SUM(CASE WHEN PerformanceRating IS NULL OR (regexp_full_match(trim(PerformanceRating, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(PerformanceRating, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'RelationshipSatisfaction' AS column_name, CAST(SUM(CASE WHEN RelationshipSatisfaction IS NULL OR (regexp_full_match(trim(RelationshipSatisfaction, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(RelationshipSatisfaction, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'StandardHours' AS column_name, CAST(SUM(CASE WHEN StandardHours IS NULL OR (regexp_full_match(trim(StandardHours, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(StandardHours, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'WorkLifeBalance' AS column_name, CAST(SUM(CASE WHEN WorkLifeBalance IS NULL OR (regexp_full_match(trim(WorkLifeBalance, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(WorkLifeBalance, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'YearsAtCompany' AS column_name, CAST(SUM(CASE WHEN YearsAtCompany IS NULL OR (regexp_full_match(trim(YearsAtCompany, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(YearsAtCompany, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'YearsInCurrentRole' AS column_name, CAST(SUM(CASE WHEN YearsInCurrentRole IS NULL OR (regexp_full_match(trim(YearsInCurrentRole, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(YearsInCurrentRole, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'YearsSinceLastPromotion' AS column_name, CAST(SUM(CASE WHEN YearsSinceLastPromotion IS NULL OR (regexp_full_match(trim(YearsSinceLastPromotion, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(YearsSinceLastPromotion, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
UNION ALL
SELECT 'YearsWithCurrManager' AS column_name, CAST(SUM(CASE WHEN YearsWithCurrManager IS NULL OR (regexp_full_match(trim(YearsWithCurrManager, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(YearsWithCurrManager, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647) THEN 0 ELSE 1 END) AS BIGINT) AS violations FROM staff_feed_lines
