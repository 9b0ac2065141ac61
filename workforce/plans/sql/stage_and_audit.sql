-- The four staging audits as (audit, item, value) rows.
SELECT 'row_count' AS audit, CAST(NULL AS VARCHAR) AS item, CAST(COUNT(*) AS BIGINT) AS value FROM staff_snapshot
UNION ALL SELECT 'attrition', Attrition, COUNT(*) FROM staff_snapshot GROUP BY Attrition
UNION ALL SELECT 'duplicate_keys', CAST(EmployeeNumber AS VARCHAR), COUNT(*) FROM staff_snapshot GROUP BY EmployeeNumber HAVING COUNT(*) > 1
UNION ALL SELECT 'nulls', 'EmployeeNumber', COUNT(*) - COUNT(EmployeeNumber) FROM staff_snapshot
UNION ALL SELECT 'nulls', 'Department', COUNT(*) - COUNT(Department) FROM staff_snapshot
UNION ALL SELECT 'nulls', 'JobRole', COUNT(*) - COUNT(JobRole) FROM staff_snapshot
UNION ALL SELECT 'nulls', 'MonthlyIncome', COUNT(*) - COUNT(MonthlyIncome) FROM staff_snapshot
