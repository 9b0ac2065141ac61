-- One key per distinct non-null employee number, in number order.
SELECT EmployeeNumber, CAST(row_number() OVER (ORDER BY EmployeeNumber) AS BIGINT) AS employee_key
FROM (SELECT DISTINCT EmployeeNumber FROM staff_snapshot WHERE EmployeeNumber IS NOT NULL)
