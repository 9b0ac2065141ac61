-- Staging row count.
SELECT CAST(COUNT(*) AS BIGINT) AS Total_Employees FROM staff_snapshot
