-- Landed feed lines whose fields all fit their staging types, typed; repeats kept.
SELECT source_file, line_no, CAST(trim(Age, ' ') AS INTEGER) AS Age, Attrition, BusinessTravel, CAST(trim(DailyRate, ' ') AS INTEGER) AS DailyRate, Department, CAST(trim(DistanceFromHome, ' ') AS INTEGER) AS DistanceFromHome, CAST(trim(Education, ' ') AS INTEGER) AS Education, EducationField, CAST(trim(EmployeeCount, ' ') AS INTEGER) AS EmployeeCount, CAST(trim(EmployeeNumber, ' ') AS BIGINT) AS EmployeeNumber, CAST(trim(EnvironmentSatisfaction, ' ') AS INTEGER) AS EnvironmentSatisfaction, Gender, CAST(trim(HourlyRate, ' ') AS INTEGER) AS HourlyRate, CAST(trim(JobInvolvement, ' ') AS INTEGER) AS JobInvolvement, CAST(trim(JobLevel, ' ') AS INTEGER) AS JobLevel, JobRole, CAST(trim(JobSatisfaction, ' ') AS INTEGER) AS JobSatisfaction, MaritalStatus, CAST(trim(MonthlyIncome, ' ') AS INTEGER) AS MonthlyIncome, CAST(trim(MonthlyRate, ' ') AS INTEGER) AS MonthlyRate, CAST(trim(PercentSalaryHike, ' ') AS INTEGER) AS PercentSalaryHike, CAST(trim(StockOptionLevel, ' ') AS INTEGER) AS StockOptionLevel, CAST(trim(NumCompaniesWorked, ' ') AS INTEGER) AS NumCompaniesWorked, CAST(trim(TotalWorkingYears, ' ') AS INTEGER) AS TotalWorkingYears, CAST(trim(TrainingTimesLastYear, ' ') AS INTEGER) AS TrainingTimesLastYear, Over18, OverTime, CAST(trim(PerformanceRating, ' ') AS INTEGER) AS PerformanceRating, CAST(trim(RelationshipSatisfaction, ' ') AS INTEGER) AS RelationshipSatisfaction, CAST(trim(StandardHours, ' ') AS INTEGER) AS StandardHours, CAST(trim(WorkLifeBalance, ' ') AS INTEGER) AS WorkLifeBalance, CAST(trim(YearsAtCompany, ' ') AS INTEGER) AS YearsAtCompany, CAST(trim(YearsInCurrentRole, ' ') AS INTEGER) AS YearsInCurrentRole, CAST(trim(YearsSinceLastPromotion, ' ') AS INTEGER) AS YearsSinceLastPromotion, CAST(trim(YearsWithCurrManager, ' ') AS INTEGER) AS YearsWithCurrManager
FROM staff_feed_lines
WHERE (Age IS NULL OR (regexp_full_match(trim(Age, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(Age, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (Attrition IS NULL OR length(Attrition) <= 20) AND (BusinessTravel IS NULL OR length(BusinessTravel) <= 50) AND (DailyRate IS NULL OR (regexp_full_match(trim(DailyRate, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(DailyRate, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (Department IS NULL OR length(Department) <= 50) AND (DistanceFromHome IS NULL OR (regexp_full_match(trim(DistanceFromHome, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(DistanceFromHome, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (Education IS NULL OR (regexp_full_match(trim(Education, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(Education, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (EducationField IS NULL OR length(EducationField) <= 50) AND (EmployeeCount IS NULL OR (regexp_full_match(trim(EmployeeCount, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(EmployeeCount, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (EmployeeNumber IS NULL OR (regexp_full_match(trim(EmployeeNumber, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(EmployeeNumber, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (EnvironmentSatisfaction IS NULL OR (regexp_full_match(trim(EnvironmentSatisfaction, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(EnvironmentSatisfaction, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (Gender IS NULL OR length(Gender) <= 10) AND (HourlyRate IS NULL OR (regexp_full_match(trim(HourlyRate, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(HourlyRate, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (JobInvolvement IS NULL OR (regexp_full_match(trim(JobInvolvement, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(JobInvolvement, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (JobLevel IS NULL OR (regexp_full_match(trim(JobLevel, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(JobLevel, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (JobRole IS NULL OR length(JobRole) <= 50) AND (JobSatisfaction IS NULL OR (regexp_full_match(trim(JobSatisfaction, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(JobSatisfaction, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (MaritalStatus IS NULL OR length(MaritalStatus) <= 20) AND (MonthlyIncome IS NULL OR (regexp_full_match(trim(MonthlyIncome, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(MonthlyIncome, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (MonthlyRate IS NULL OR (regexp_full_match(trim(MonthlyRate, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(MonthlyRate, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (PercentSalaryHike IS NULL OR (regexp_full_match(trim(PercentSalaryHike, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(PercentSalaryHike, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (StockOptionLevel IS NULL OR (regexp_full_match(trim(StockOptionLevel, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(StockOptionLevel, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (NumCompaniesWorked IS NULL OR (regexp_full_match(trim(NumCompaniesWorked, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(NumCompaniesWorked, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (TotalWorkingYears IS NULL OR (regexp_full_match(trim(TotalWorkingYears, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(TotalWorkingYears, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (TrainingTimesLastYear IS NULL OR (regexp_full_match(trim(TrainingTimesLastYear, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(TrainingTimesLastYear, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (Over18 IS NULL OR length(Over18) <= 5) AND (OverTime IS NULL OR length(OverTime) <= 5) AND (PerformanceRating IS NULL OR (regexp_full_match(trim(PerformanceRating, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(PerformanceRating, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (RelationshipSatisfaction IS NULL OR (regexp_full_match(trim(RelationshipSatisfaction, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(RelationshipSatisfaction, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (StandardHours IS NULL OR (regexp_full_match(trim(StandardHours, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(StandardHours, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (WorkLifeBalance IS NULL OR (regexp_full_match(trim(WorkLifeBalance, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(WorkLifeBalance, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (YearsAtCompany IS NULL OR (regexp_full_match(trim(YearsAtCompany, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(YearsAtCompany, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (YearsInCurrentRole IS NULL OR (regexp_full_match(trim(YearsInCurrentRole, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(YearsInCurrentRole, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (YearsSinceLastPromotion IS NULL OR (regexp_full_match(trim(YearsSinceLastPromotion, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(YearsSinceLastPromotion, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647)) AND (YearsWithCurrManager IS NULL OR (regexp_full_match(trim(YearsWithCurrManager, ' '), '[+-]?[0-9]+') AND TRY_CAST(trim(YearsWithCurrManager, ' ') AS HUGEINT) BETWEEN -2147483648 AND 2147483647))
