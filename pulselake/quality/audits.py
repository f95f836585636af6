"""Table-level data quality checks: composite keys, row counts and custom SQL checks."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.operators.frames import union_by_name
from pulselake.warehouse.views import register_temp_views


def check_key(table_name: str, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row with counts of distinct keys, duplicate keys and keys containing a null."""
    is_duplicate = F.col("_copies") > 1
    has_null = F.array_contains(
        F.array(*(F.col(column).isNull() for column in key_columns)), True
    )
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("_copies"))
        .agg(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("distinct_keys"),
            F.count_if(is_duplicate).alias("repeated_keys"),
            F.count_if(has_null).alias("null_keys"),
            F.count_if(is_duplicate | has_null).alias("observed"),
        )
        .withColumn("passed", F.col("observed") == 0)
    )


def summarize_table(table_name: str, df: DataFrame, date_column: Column) -> DataFrame:
    """Return one row with the table's row count and the minimum and maximum of ``date_column``."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
    )


@dataclass(frozen=True)
class SqlCheck:
    """A scalar Spark SQL query and its expected result. A failed ``blocking`` check aborts the refresh."""

    name: str
    sql: str
    expected: int | float = 0
    blocking: bool = False


def parse_sql_checks(toml_text: str) -> list[SqlCheck]:
    """Parse one check per TOML section. ``sql`` is required; ``expected`` and ``blocking`` are optional."""
    checks = []
    for name, section in tomllib.loads(toml_text).items():
        if not isinstance(section, dict) or section.keys() - {
            "expected",
            "blocking",
        } != {"sql"}:
            raise ValueError(
                f"the check {name} must have sql, may have expected and blocking, and takes nothing else"
            )
        checks.append(SqlCheck(name, **section))
    return checks


def run_sql_checks(
    spark: SparkSession, tables: Mapping[str, DataFrame], checks: Iterable[SqlCheck]
) -> DataFrame:
    """Register ``tables`` as temp views and return one row per check. An empty or null result fails the check."""
    register_temp_views(tables)
    return union_by_name(_run_sql_check(spark, check) for check in checks)


def _run_sql_check(spark: SparkSession, check: SqlCheck) -> DataFrame:
    # Adding a long zero widens small integer types to BIGINT without truncating fractional values.
    zero = F.lit(0).cast("long")
    return (
        spark.range(0, 1, numPartitions=1)
        .select(
            F.lit(check.name).alias("check_name"),
            (spark.sql(check.sql).scalar() + zero).alias("observed"),
            (F.lit(check.expected) + zero).alias("expected"),
        )
        .withColumn("passed", F.col("observed").eqNullSafe(F.col("expected")))
    )
