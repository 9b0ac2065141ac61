"""Warehouse tables and reports under lasting names.

The three warehouse tables are catalog tables in the layer ``dw``, and the eleven
reports are catalog views in ``rpt`` that refer to them by name.  A session that
neither built nor published anything reads them all, and the views follow every
rebuild without being published again.

A rebuild writes a new version of all three tables first and only then points
the names to it.  A failure before that leaves every name on the old version;
the names move one after another, so a reader who can't accept a mixture in that
moment takes the tables from :meth:`Warehouse.built`.  How long names last is up
to the catalog: the default one keeps them as long as the application, a Hive
metastore for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from workforce.functions.numbers import quotient_sql
from workforce.functions.rules import (
    ACTION_RULES,
    LOWEST_BUCKET,
    RISK_BUCKETS,
    SEGMENT_RULES,
    TENURE_BANDS,
    TENURE_CATCH_ALL,
)
from workforce.plans.warehouse import build_with_quarantine
from workforce.session import new_work_dir
from workforce.sources.staging import ensure_layers
from workforce.sources.tables import BUILT_WAREHOUSE, PUBLISHED_WAREHOUSE, Warehouse, read_staging, table_path
from workforce.sources.versions import current_version

MIN_GROUP = 15
TOP_EMPLOYEES = 25
_YES = "lower(trim(Attrition)) = 'yes'"
_NO = "lower(trim(Attrition)) = 'no'"
_MEASURES = {"avg_monthly_income": "MonthlyIncome", "avg_years_at_company": "YearsAtCompany",
             "avg_worklife_balance": "WorkLifeBalance", "avg_job_satisfaction": "JobSatisfaction"}


def _cases(value: str, test: str, cases: list[tuple[str, int]], otherwise: str) -> str:
    whens = " ".join(f"WHEN {value} {test} {limit} THEN '{label}'" for label, limit in cases)
    return f"CASE {whens} ELSE '{otherwise}' END"


def _score(rules) -> str:
    return " + ".join(f"IF({rule.condition}, {rule.points}, 0)" for rule in rules)


def report_sql(dw: str = "dw") -> dict[str, str]:
    """The eleven reports as Spark SQL over the warehouse tables in layer ``dw``, by name."""
    fact, job, employee = (f"{dw}.{role}" for role in ("fact_employee_snapshot", "dim_job", "dim_employee"))
    sums = ", ".join(f"sum({c}) AS sum_{c}, count({c}) AS n_{c}" for c in _MEASURES.values())
    counted = f"count(*) AS n, sum(IF({_YES}, 1, 0)) AS yes, {sums}"
    # The fact shrinks to one row per job before it meets the job dimension.
    jobs = f"(SELECT job_key, {counted} FROM {fact} GROUP BY job_key) JOIN {job} USING (job_key)"
    trio = f"n AS employees, yes AS attrition_yes, {quotient_sql('100 * yes', 'n', 5)} AS attrition_rate_pct"
    flag = "CASE lower(trim(OverTime)) WHEN 'yes' THEN 'Yes' WHEN 'no' THEN 'No' ELSE OverTime END AS OverTime"
    band = f"{_cases('YearsAtCompany', '<=', TENURE_BANDS, TENURE_CATCH_ALL)} AS tenure_band"

    def means(names: list[str], precision: int) -> str:
        return ", ".join(f"{quotient_sql(f'sum_{_MEASURES[n]}', f'n_{_MEASURES[n]}', precision)} AS {n}" for n in names)

    def by_job(groups: str, names: str, more: str = "") -> str:
        added = ", ".join(f"sum({c}) AS {c}" for c in ["n", "yes", *(
            f"{part}_{m}" for m in _MEASURES.values() for part in ("sum", "n"))])
        return f"SELECT {names}, {trio}{more} FROM (SELECT {groups}, {added} FROM {jobs} GROUP BY ALL)"

    roles = by_job("Department, JobRole", "Department, JobRole")
    tenure = f"SELECT tenure_band, {trio} FROM (SELECT {band}, {counted} FROM {fact} GROUP BY ALL)"
    whole = trio.replace("AS employees", "AS total_employees")
    scored = f"""SELECT employee_key, {_score(SEGMENT_RULES)} AS risk_score, {counted}
        FROM {fact} JOIN {job} USING (job_key) WHERE {_NO} GROUP BY ALL"""
    segments = f"""SELECT {_cases('risk_score', '>=', RISK_BUCKETS, LOWEST_BUCKET)} AS risk_bucket, sum(n) AS n,
        sum(risk_score * n) AS score, {', '.join(f'sum({p}_{m}) AS {p}_{m}' for m in ('MonthlyIncome', 'YearsAtCompany')
                                                for p in ('sum', 'n'))}
        FROM ({scored}) JOIN (SELECT DISTINCT employee_key FROM {employee}) USING (employee_key) GROUP BY ALL"""
    top = f"""SELECT *, {_score(ACTION_RULES)} AS risk_score
        FROM {fact} JOIN {job} USING (job_key) JOIN {employee} USING (employee_key) WHERE {_NO}
        ORDER BY risk_score DESC, MonthlyIncome, EmployeeNumber, snapshot_id LIMIT {TOP_EMPLOYEES}"""
    return {
        "attrition_overall": f"SELECT {whole} FROM (SELECT {counted} FROM {fact})",
        "attrition_by_department": by_job("Department", "Department"),
        "attrition_by_jobrole": roles,
        "attrition_by_overtime": by_job(flag, "OverTime"),
        "attrition_by_tenure_band": tenure,
        "executive_summary": f"SELECT {whole}, {means(list(_MEASURES), 12)} FROM (SELECT {counted} FROM {fact})",
        "key_driver_department_role": f"SELECT * FROM ({roles}) WHERE employees >= {MIN_GROUP}",
        "key_driver_overtime": by_job(flag, "OverTime", ", " + means(["avg_job_satisfaction", "avg_worklife_balance"], 10)),
        "key_driver_tenure_band": tenure,
        "risk_segments_current_employees": f"""SELECT risk_bucket, n AS employees,
            {quotient_sql('score', 'n', 10)} AS avg_risk_score, {means(['avg_monthly_income'], 12)},
            {means(['avg_years_at_company'], 10)} FROM ({segments})""",
        "top_high_risk_employees": f"""SELECT EmployeeNumber, Department, JobRole, OverTime, YearsAtCompany,
            MonthlyIncome, JobSatisfaction, WorkLifeBalance, risk_score,
            dense_rank() OVER (ORDER BY risk_score DESC) AS risk_rank FROM ({top})""",
    }


def attach_tables(spark: SparkSession, target: str, prefix: str = "") -> None:
    """Point the warehouse's names to the version in force in ``target``."""
    attach_folder(spark, current_version(spark, target), BUILT_WAREHOUSE, prefix)


def attach_folder(spark: SparkSession, folder: str, files: dict[str, str], prefix: str = "") -> None:
    """Point the warehouse's names to the tables in ``folder``, which stay where they are."""
    for role, schema in Warehouse.SCHEMAS.items():
        name, path = f"{prefix}dw.{role}", table_path(folder, files[role])
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        else:
            spark.catalog.createTable(name, path=path, source="parquet", schema=schema)
        spark.catalog.refreshTable(name)


def publish_named_views(spark: SparkSession, prefix: str = "") -> list[str]:
    """Create or replace the eleven report views; returns their names."""
    definitions = report_sql(f"{prefix}dw")
    for name, sql in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {prefix}rpt.v_{name} AS {sql}")
    return [f"{prefix}rpt.v_{name}" for name in definitions]


def named_contents(spark: SparkSession, prefix: str = "") -> DataFrame:
    """(object_name, rows, employees) of every warehouse table and report view, read by name.

    ``employees`` adds up the object's headcounts and is null where it has none.
    """
    found = None
    for name in [*(f"dw.{role}" for role in Warehouse.ROLES), *(f"rpt.v_{report}" for report in report_sql())]:
        table = spark.table(prefix + name)
        count = next((c for c in ("total_employees", "employees") if c in table.columns), "CAST(NULL AS BIGINT)")
        part = table.selectExpr(f"{count} AS headcount").selectExpr(
            f"'{name}' AS object_name", "count(*) AS rows", "CAST(sum(headcount) AS BIGINT) AS employees")
        found = part if found is None else found.unionAll(part)
    return found


def rebuild_named_warehouse(spark: SparkSession, data_dir: str, root: str | None = None,
                            prefix: str = "") -> DataFrame:
    """Name the published warehouse and its reports, rebuild it from staging, and
    return what a new session reads under the names."""
    root = (root or new_work_dir(spark, "named")).rstrip("/")
    ensure_layers(spark, root, prefix)
    target = f"{root}/warehouse"
    attach_folder(spark, data_dir, PUBLISHED_WAREHOUSE, prefix)
    publish_named_views(spark, prefix)
    build_with_quarantine(read_staging(spark, data_dir), target)
    attach_tables(spark, target, prefix)
    return named_contents(spark.newSession(), prefix)
