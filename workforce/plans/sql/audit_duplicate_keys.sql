-- Employee numbers on more than one staging row; null is one number.
SELECT EmployeeNumber, CAST(COUNT(*) AS BIGINT) AS Duplicate_Count FROM staff_snapshot
GROUP BY ALL HAVING COUNT(*) > 1
