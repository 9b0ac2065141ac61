-- Null counts of the four key staging fields.
SELECT CAST(SUM(CASE WHEN EmployeeNumber IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Null_EmployeeNumber,
  CAST(SUM(CASE WHEN Department IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Null_Department,
  CAST(SUM(CASE WHEN JobRole IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Null_JobRole,
  CAST(SUM(CASE WHEN MonthlyIncome IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS Null_MonthlyIncome
FROM staff_snapshot
