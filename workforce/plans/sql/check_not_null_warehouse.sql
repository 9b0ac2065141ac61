-- Null count of every required warehouse column.
SELECT 'dim_job' AS table_name, 'job_key' AS column_name, CAST(COUNT(*) - COUNT(job_key) AS BIGINT) AS violations FROM wh_dim_job
UNION ALL
SELECT 'dim_job' AS table_name, 'Department' AS column_name, CAST(COUNT(*) - COUNT(Department) AS BIGINT) AS violations FROM wh_dim_job
UNION ALL
SELECT 'dim_job' AS table_name, 'JobRole' AS column_name, CAST(COUNT(*) - COUNT(JobRole) AS BIGINT) AS violations FROM wh_dim_job
UNION ALL
SELECT 'dim_job' AS table_name, 'JobLevel' AS column_name, CAST(COUNT(*) - COUNT(JobLevel) AS BIGINT) AS violations FROM wh_dim_job
UNION ALL
SELECT 'dim_job' AS table_name, 'BusinessTravel' AS column_name, CAST(COUNT(*) - COUNT(BusinessTravel) AS BIGINT) AS violations FROM wh_dim_job
UNION ALL
SELECT 'dim_job' AS table_name, 'OverTime' AS column_name, CAST(COUNT(*) - COUNT(OverTime) AS BIGINT) AS violations FROM wh_dim_job
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_key' AS column_name, CAST(COUNT(*) - COUNT(employee_key) AS BIGINT) AS violations FROM wh_dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'EmployeeNumber' AS column_name, CAST(COUNT(*) - COUNT(EmployeeNumber) AS BIGINT) AS violations FROM wh_dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'Age' AS column_name, CAST(COUNT(*) - COUNT(Age) AS BIGINT) AS violations FROM wh_dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'Gender' AS column_name, CAST(COUNT(*) - COUNT(Gender) AS BIGINT) AS violations FROM wh_dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'MaritalStatus' AS column_name, CAST(COUNT(*) - COUNT(MaritalStatus) AS BIGINT) AS violations FROM wh_dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'DistanceFromHome' AS column_name, CAST(COUNT(*) - COUNT(DistanceFromHome) AS BIGINT) AS violations FROM wh_dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'Education' AS column_name, CAST(COUNT(*) - COUNT(Education) AS BIGINT) AS violations FROM wh_dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'NumCompaniesWorked' AS column_name, CAST(COUNT(*) - COUNT(NumCompaniesWorked) AS BIGINT) AS violations FROM wh_dim_employee
UNION ALL
SELECT 'dim_employee' AS table_name, 'TotalWorkingYears' AS column_name, CAST(COUNT(*) - COUNT(TotalWorkingYears) AS BIGINT) AS violations FROM wh_dim_employee
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'snapshot_id' AS column_name, CAST(COUNT(*) - COUNT(snapshot_id) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'employee_key' AS column_name, CAST(COUNT(*) - COUNT(employee_key) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'job_key' AS column_name, CAST(COUNT(*) - COUNT(job_key) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'Attrition' AS column_name, CAST(COUNT(*) - COUNT(Attrition) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'EnvironmentSatisfaction' AS column_name, CAST(COUNT(*) - COUNT(EnvironmentSatisfaction) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'JobInvolvement' AS column_name, CAST(COUNT(*) - COUNT(JobInvolvement) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'JobSatisfaction' AS column_name, CAST(COUNT(*) - COUNT(JobSatisfaction) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'RelationshipSatisfaction' AS column_name, CAST(COUNT(*) - COUNT(RelationshipSatisfaction) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'WorkLifeBalance' AS column_name, CAST(COUNT(*) - COUNT(WorkLifeBalance) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'MonthlyIncome' AS column_name, CAST(COUNT(*) - COUNT(MonthlyIncome) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'DailyRate' AS column_name, CAST(COUNT(*) - COUNT(DailyRate) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'HourlyRate' AS column_name, CAST(COUNT(*) - COUNT(HourlyRate) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'MonthlyRate' AS column_name, CAST(COUNT(*) - COUNT(MonthlyRate) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'PercentSalaryHike' AS column_name, CAST(COUNT(*) - COUNT(PercentSalaryHike) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'StockOptionLevel' AS column_name, CAST(COUNT(*) - COUNT(StockOptionLevel) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'PerformanceRating' AS column_name, CAST(COUNT(*) - COUNT(PerformanceRating) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'TrainingTimesLastYear' AS column_name, CAST(COUNT(*) - COUNT(TrainingTimesLastYear) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'YearsAtCompany' AS column_name, CAST(COUNT(*) - COUNT(YearsAtCompany) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'YearsInCurrentRole' AS column_name, CAST(COUNT(*) - COUNT(YearsInCurrentRole) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'YearsSinceLastPromotion' AS column_name, CAST(COUNT(*) - COUNT(YearsSinceLastPromotion) AS BIGINT) AS violations FROM wh_fact_snapshot
UNION ALL
SELECT 'fact_employee_snapshot' AS table_name, 'YearsWithCurrManager' AS column_name, CAST(COUNT(*) - COUNT(YearsWithCurrManager) AS BIGINT) AS violations FROM wh_fact_snapshot
