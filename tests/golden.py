"""A twelve-row staging table, made up for the tests, whose report results are worked out by hand."""

from __future__ import annotations

from workforce.schema import STAGING_NAMES, STAGING_SCHEMA

# EmployeeNumber, Department, JobRole, OverTime, EducationField, Attrition,
# JobSatisfaction, WorkLifeBalance, EnvironmentSatisfaction, YearsAtCompany, MonthlyIncome
GOLDEN_ROWS = [
    (1, "Sales", "Rep", "Yes", "Marketing", "No", 1, 1, 1, 0, 2000),
    (2, " Sales ", "Rep", "Yes", "Marketing", "No", 2, 2, 3, 1, 2000),
    (3, "Sales", "Rep", "Yes", None, "No", 2, 3, 2, 2, 3000),
    (4, "Sales", "Rep", "Yes", "", "No", 3, 2, 3, 3, 2500),
    (5, "Sales", "Rep", "Yes", "  ", "No", 3, 3, 3, 5, 4000),
    (6, "Sales", "Manager", "No", "Marketing", "No", 2, 3, 3, 6, 9000),
    (7, "Research", "Scientist", "No", "Medical", "No", 4, 4, 2, 10, 6001),
    (8, "Research", "Scientist", "No", "Medical", "No", 4, 4, 4, 11, 7000),
    (9, "Research", "Scientist", "Yes", "Medical", "Yes", 1, 1, 1, 0, 2200),
    (10, "Research", "Scientist", "No", "Medical", "Yes ", 3, 3, 3, 2, 3100),
    (11, "Sales", "Rep", "Yes", "Marketing", "Yes", 2, 2, 2, 1, 2400),
    (12, "Research", "Director", "No", "Medical", "Unknown", 1, 1, 1, 20, 15000),
]
GIVEN = ["EmployeeNumber", "Department", "JobRole", "OverTime", "EducationField", "Attrition",
         "JobSatisfaction", "WorkLifeBalance", "EnvironmentSatisfaction", "YearsAtCompany",
         "MonthlyIncome"]
DEFAULTS = {"BusinessTravel": "Rarely", "Gender": "Female", "MaritalStatus": "Single",
            "Over18": "Y"}


def golden_rows(rows=GOLDEN_ROWS) -> list[tuple]:
    out = []
    for r in rows:
        given = dict(zip(GIVEN, r))
        full = []
        for name in STAGING_NAMES:
            if name in given:
                full.append(given[name])
            elif name in DEFAULTS:
                full.append(DEFAULTS[name])
            else:
                full.append(1)
        out.append(tuple(full))
    return out


def golden_staging(spark, rows=GOLDEN_ROWS):
    return spark.createDataFrame(golden_rows(rows), STAGING_SCHEMA)
