-- Staging after loading the landed extract once: its rows, untouched.
SELECT Age, Attrition, BusinessTravel, DailyRate, Department, DistanceFromHome, Education, EducationField, EmployeeCount, EmployeeNumber, EnvironmentSatisfaction, Gender, HourlyRate, JobInvolvement, JobLevel, JobRole, JobSatisfaction, MaritalStatus, MonthlyIncome, MonthlyRate, PercentSalaryHike, StockOptionLevel, NumCompaniesWorked, TotalWorkingYears, TrainingTimesLastYear, Over18, OverTime, PerformanceRating, RelationshipSatisfaction, StandardHours, WorkLifeBalance, YearsAtCompany, YearsInCurrentRole, YearsSinceLastPromotion, YearsWithCurrManager FROM staff_snapshot
