-- Staging rows per raw outcome spelling.
SELECT Attrition, CAST(COUNT(*) AS BIGINT) AS Employee_Count FROM staff_snapshot GROUP BY ALL
ORDER BY Employee_Count DESC
