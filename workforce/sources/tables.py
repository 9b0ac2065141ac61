"""Reading the staging table, the landed feed and the warehouse.

Every reader selects columns by name, so Parquet column pruning and filter
pushdown reach the scan, and a table written with another column order reads
the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql.types import StructType

from workforce.schema import (
    DIM_EMPLOYEE_SCHEMA,
    DIM_JOB_SCHEMA,
    FACT_SCHEMA,
    FEED_SCHEMA,
    STAGING_SCHEMA,
)

# File names of the tables inside a data folder.
STAGING_TABLE = "staff_snapshot"
FEED_TABLE = "staff_feed_lines"
PUBLISHED_WAREHOUSE = {
    "dim_job": "wh_dim_job",
    "dim_employee": "wh_dim_employee",
    "fact_employee_snapshot": "wh_fact_snapshot",
}
BUILT_WAREHOUSE = {
    "dim_job": "dim_job",
    "dim_employee": "dim_employee",
    "fact_employee_snapshot": "fact_employee_snapshot",
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``; ``.parquet`` is added when missing."""
    folder = folder.rstrip("/")
    return f"{folder}/{name}" if name.endswith(".parquet") else f"{folder}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table; with a known ``schema`` no file footer is read up front."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_staging(spark: SparkSession, folder: str, name: str = STAGING_TABLE) -> DataFrame:
    """The staging table (35 columns in staging order)."""
    return read_parquet(spark, table_path(folder, name), STAGING_SCHEMA)


def read_feed(spark: SparkSession, folder: str, name: str = FEED_TABLE) -> DataFrame:
    """Landed feed lines: file metadata plus the 35 staging columns as text."""
    return read_parquet(spark, table_path(folder, name), FEED_SCHEMA)


class Warehouse:
    """The three star-schema tables as DataFrames.

    Tables given as DataFrames are used as they are; tables given by path are
    read on first use, so a report over the fact alone never touches the
    dimensions' files.
    """

    ROLES = ("dim_job", "dim_employee", "fact_employee_snapshot")
    SCHEMAS = {"dim_job": DIM_JOB_SCHEMA, "dim_employee": DIM_EMPLOYEE_SCHEMA,
               "fact_employee_snapshot": FACT_SCHEMA}

    def __init__(self, dim_job: DataFrame | None = None, dim_employee: DataFrame | None = None,
                 fact: DataFrame | None = None, *, spark: SparkSession | None = None,
                 paths: dict[str, str] | None = None):
        self._frames = {"dim_job": dim_job, "dim_employee": dim_employee,
                        "fact_employee_snapshot": fact}
        self._spark = spark
        self._paths = paths or {}

    def _table(self, role: str) -> DataFrame:
        if self._frames[role] is None:
            if role not in self._paths or self._spark is None:
                raise ValueError(f"warehouse has no {role} table")
            self._frames[role] = read_parquet(self._spark, self._paths[role], self.SCHEMAS[role])
        return self._frames[role]

    @property
    def dim_job(self) -> DataFrame:
        return self._table("dim_job")

    @property
    def dim_employee(self) -> DataFrame:
        return self._table("dim_employee")

    @property
    def fact(self) -> DataFrame:
        return self._table("fact_employee_snapshot")

    @classmethod
    def read(cls, spark: SparkSession, folder: str,
             names: dict[str, str] | None = None) -> Warehouse:
        """A warehouse in ``folder``; ``names`` maps table roles to file names."""
        names = names or PUBLISHED_WAREHOUSE
        return cls(spark=spark, paths={r: table_path(folder, names[r]) for r in cls.ROLES})

    @classmethod
    def published(cls, spark: SparkSession, folder: str) -> Warehouse:
        """The warehouse as published next to the staging extract."""
        return cls.read(spark, folder, PUBLISHED_WAREHOUSE)

    @classmethod
    def built(cls, spark: SparkSession, folder: str) -> Warehouse:
        """The warehouse in force among the versions that builds published in ``folder``."""
        from workforce.sources.versions import current_version

        version = current_version(spark, folder)
        if version is None:
            raise FileNotFoundError(f"no warehouse was published in {folder}")
        return cls.read(spark, version, BUILT_WAREHOUSE)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_employee": self.dim_employee,
            "dim_job": self.dim_job,
            "fact_employee_snapshot": self.fact,
        }
