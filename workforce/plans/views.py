"""Publishing the reports as named views.

Views are session views over DataFrames that read the warehouse files when
the view is queried.  Publishing again after a rebuild picks up the new
files; a permanent catalog view could not refer to these DataFrame plans, and
the default catalog does not outlive the session anyway.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workforce.plans import reports
from workforce.sources.tables import Warehouse

VIEW_PREFIX = "v_"

# The eleven published reports, by view name without the prefix.
REPORT_VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "attrition_overall": reports.attrition_overall,
    "attrition_by_department": reports.attrition_by_department,
    "attrition_by_jobrole": reports.attrition_by_jobrole,
    "attrition_by_overtime": reports.attrition_by_overtime,
    "attrition_by_tenure_band": reports.attrition_by_tenure_band,
    "executive_summary": reports.executive_summary,
    "key_driver_department_role": reports.key_driver_department_role,
    "key_driver_overtime": reports.key_driver_overtime,
    "key_driver_tenure_band": reports.key_driver_tenure_band,
    "risk_segments_current_employees": reports.risk_segments_current_employees,
    "top_high_risk_employees": reports.top_high_risk_employees,
}


def publish_views(wh: Warehouse, names: list[str] | None = None,
                  prefix: str = VIEW_PREFIX) -> list[str]:
    """Create or replace the report views; returns the view names."""
    published = []
    for name in names or list(REPORT_VIEWS):
        REPORT_VIEWS[name](wh).createOrReplaceTempView(prefix + name)
        published.append(prefix + name)
    return published


def view_row_counts(spark: SparkSession, views: list[str]) -> DataFrame:
    """(view_name, rows): how many rows each named view returns when read now."""
    out = None
    for v in views:
        part = spark.table(v).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(v).alias("view_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def read_view(spark: SparkSession, report: str, prefix: str = VIEW_PREFIX) -> DataFrame:
    """Read a published report by its view name."""
    return spark.table(prefix + report)
