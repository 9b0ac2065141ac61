-- Employee number and the eight labels cleaned as the warehouse load cleans them.
SELECT EmployeeNumber, CASE WHEN lower(trim(Attrition, ' ')) = 'yes' THEN 'Yes' WHEN lower(trim(Attrition, ' ')) = 'no' THEN 'No' ELSE trim(Attrition, ' ') END AS Attrition, trim(BusinessTravel, ' ') AS BusinessTravel,
  trim(Department, ' ') AS Department, NULLIF(trim(EducationField, ' '), '') AS EducationField,
  trim(Gender, ' ') AS Gender, trim(JobRole, ' ') AS JobRole, trim(MaritalStatus, ' ') AS MaritalStatus,
  CASE WHEN lower(trim(OverTime, ' ')) = 'yes' THEN 'Yes' WHEN lower(trim(OverTime, ' ')) = 'no' THEN 'No' ELSE trim(OverTime, ' ') END AS OverTime
FROM staff_snapshot
