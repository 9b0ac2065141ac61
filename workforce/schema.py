"""Table layouts of the attrition warehouse.

Staging holds the HR extract as landed: 35 columns, every one nullable.  The
warehouse is a star schema of a job dimension, an employee dimension and one
fact row per employee.  Everything else in the package refers to columns by
the names defined here.
"""

from __future__ import annotations

from pyspark.sql import types as T

INT = T.IntegerType()
LONG = T.LongType()
STRING = T.StringType()

# The 35 staging columns in staging order, with their Spark types.
STAGING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("Age", INT),
    ("Attrition", STRING),
    ("BusinessTravel", STRING),
    ("DailyRate", INT),
    ("Department", STRING),
    ("DistanceFromHome", INT),
    ("Education", INT),
    ("EducationField", STRING),
    ("EmployeeCount", INT),
    ("EmployeeNumber", LONG),
    ("EnvironmentSatisfaction", INT),
    ("Gender", STRING),
    ("HourlyRate", INT),
    ("JobInvolvement", INT),
    ("JobLevel", INT),
    ("JobRole", STRING),
    ("JobSatisfaction", INT),
    ("MaritalStatus", STRING),
    ("MonthlyIncome", INT),
    ("MonthlyRate", INT),
    ("PercentSalaryHike", INT),
    ("StockOptionLevel", INT),
    ("NumCompaniesWorked", INT),
    ("TotalWorkingYears", INT),
    ("TrainingTimesLastYear", INT),
    ("Over18", STRING),
    ("OverTime", STRING),
    ("PerformanceRating", INT),
    ("RelationshipSatisfaction", INT),
    ("StandardHours", INT),
    ("WorkLifeBalance", INT),
    ("YearsAtCompany", INT),
    ("YearsInCurrentRole", INT),
    ("YearsSinceLastPromotion", INT),
    ("YearsWithCurrManager", INT),
]

STAGING_NAMES: list[str] = [name for name, _ in STAGING_COLUMNS]
STAGING_TYPES: dict[str, T.DataType] = dict(STAGING_COLUMNS)
STAGING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STAGING_COLUMNS])

# Declared maximum character lengths of the staging text columns.
LABEL_LENGTHS: dict[str, int] = {
    "Attrition": 20,
    "BusinessTravel": 50,
    "Department": 50,
    "EducationField": 50,
    "Gender": 10,
    "JobRole": 50,
    "MaritalStatus": 20,
    "Over18": 5,
    "OverTime": 5,
}

TEXT_COLUMNS: list[str] = [n for n in STAGING_NAMES if n in LABEL_LENGTHS]
INTEGER_COLUMNS: list[str] = [n for n in STAGING_NAMES if n not in LABEL_LENGTHS]

# Staging columns the warehouse may leave null; every other column is required.
OPTIONAL_COLUMNS: frozenset[str] = frozenset(
    {"EducationField", "EmployeeCount", "Over18", "StandardHours"}
)
REQUIRED_COLUMNS: list[str] = [n for n in STAGING_NAMES if n not in OPTIONAL_COLUMNS]

# Labels that the warehouse load cleans, and so checks against their declared length.
CLEANED_LABELS: list[str] = [
    "Attrition",
    "BusinessTravel",
    "Department",
    "EducationField",
    "Gender",
    "JobRole",
    "MaritalStatus",
    "OverTime",
]

# Job dimension: one row per distinct combination of these six attributes.
JOB_ATTRIBUTES: list[str] = [
    "Department",
    "JobRole",
    "JobLevel",
    "BusinessTravel",
    "OverTime",
    "EducationField",
]
DIM_JOB_COLUMNS: list[str] = ["job_key", *JOB_ATTRIBUTES]

# Employee dimension: demographics and background, one row per employee.
EMPLOYEE_ATTRIBUTES: list[str] = [
    "EmployeeNumber",
    "Age",
    "Gender",
    "MaritalStatus",
    "DistanceFromHome",
    "Education",
    "NumCompaniesWorked",
    "TotalWorkingYears",
]
DIM_EMPLOYEE_COLUMNS: list[str] = ["employee_key", *EMPLOYEE_ATTRIBUTES]

# The eighteen numeric measures the fact carries from staging.
FACT_MEASURES: list[str] = [
    "EnvironmentSatisfaction",
    "JobInvolvement",
    "JobSatisfaction",
    "RelationshipSatisfaction",
    "WorkLifeBalance",
    "MonthlyIncome",
    "DailyRate",
    "HourlyRate",
    "MonthlyRate",
    "PercentSalaryHike",
    "StockOptionLevel",
    "PerformanceRating",
    "TrainingTimesLastYear",
    "YearsAtCompany",
    "YearsInCurrentRole",
    "YearsSinceLastPromotion",
    "YearsWithCurrManager",
    "StandardHours",
]
FACT_COLUMNS: list[str] = ["snapshot_id", "employee_key", "job_key", "Attrition", *FACT_MEASURES]

# Warehouse columns that may be null; every other warehouse column is required.
WAREHOUSE_OPTIONAL: dict[str, frozenset[str]] = {
    "dim_job": frozenset({"EducationField"}),
    "dim_employee": frozenset(),
    "fact_employee_snapshot": frozenset({"StandardHours"}),
}
WAREHOUSE_LAYOUT: dict[str, list[str]] = {
    "dim_job": DIM_JOB_COLUMNS,
    "dim_employee": DIM_EMPLOYEE_COLUMNS,
    "fact_employee_snapshot": FACT_COLUMNS,
}

def _struct(columns: list[str], types: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


_KEY_TYPES: dict[str, T.DataType] = {
    "job_key": LONG, "employee_key": LONG, "snapshot_id": LONG, **STAGING_TYPES}
DIM_JOB_SCHEMA = _struct(DIM_JOB_COLUMNS, _KEY_TYPES)
DIM_EMPLOYEE_SCHEMA = _struct(DIM_EMPLOYEE_COLUMNS, _KEY_TYPES)
FACT_SCHEMA = _struct(FACT_COLUMNS, _KEY_TYPES)

# Landed feed lines: file metadata, then the staging columns as raw CSV text.
FEED_META_COLUMNS: list[tuple[str, T.DataType]] = [
    ("source_file", STRING),
    ("line_no", LONG),
    ("extracted_at", T.TimestampType()),
    ("landed_at", T.TimestampType()),
]
FEED_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in FEED_META_COLUMNS]
    + [T.StructField(n, STRING, True) for n in STAGING_NAMES]
)

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
