"""Declarative column validation rules. All rules for a table are evaluated in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.operators.frames import union_by_name


class ChecksFailed(RuntimeError):
    """Raised to abort a job when required data quality checks fail."""


@dataclass(frozen=True)
class Rule:
    """A named validation rule that passes when its violation count is zero."""

    name: str
    column: str
    violations: Callable[[], Column]


def not_null(column: str) -> Rule:
    """Require non-null values. All other single-column rules ignore nulls."""
    return Rule("not_null", column, lambda: F.count_if(F.col(column).isNull()))


def non_negative(column: str) -> Rule:
    return Rule("non_negative", column, lambda: F.count_if(F.col(column) < 0))


def positive(column: str) -> Rule:
    return Rule("positive", column, lambda: F.count_if(F.col(column) <= 0))


def accepted_values(column: str, values: Collection[object]) -> Rule:
    return Rule(
        "accepted_values",
        column,
        lambda: F.count(column) - F.count_if(F.col(column).isin(*values)),
    )


def unique(column: str) -> Rule:
    """Require unique values. Each occurrence after the first counts as a violation."""
    return Rule("unique", column, lambda: F.count(column) - F.count_distinct(column))


def no_duplicate_records(key_columns: Sequence[str]) -> Rule:
    """Require a unique composite key. Each duplicate or row with a null key column counts as a violation."""
    return Rule(
        "no_duplicate_records",
        "*",
        lambda: F.count("*") - F.count_distinct(*key_columns),
    )


def check_table(table_name: str, df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one result row per rule: ``table_name, check_name, column_name, observed, expected, passed``."""
    result_structs = [
        F.struct(
            F.lit(rule.name).alias("check_name"),
            F.lit(rule.column).alias("column_name"),
            rule.violations().alias("observed"),
        )
        for rule in rules
    ]
    return (
        df.agg(F.array(*result_structs).alias("outcomes"))
        .select(F.lit(table_name).alias("table_name"), F.inline("outcomes"))
        .withColumns(
            {"expected": F.lit(0).cast("long"), "passed": F.col("observed") == 0}
        )
    )


def check_tables(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    """Run :func:`check_table` for each table in ``rules`` and union the results."""
    return union_by_name(
        check_table(name, tables[name], table_rules)
        for name, table_rules in rules.items()
    )


def require_passed(results_df: DataFrame) -> None:
    """Raise :class:`ChecksFailed` if a :func:`check_table` result (one row per check) contains any failures."""
    qualified_column = F.concat("table_name", F.lit("."), "column_name")
    failures = (
        results_df.filter(~F.col("passed"))
        .select(F.concat_ws(" ", qualified_column, "check_name"), "observed")
        .collect()
    )
    if failures:
        raise ChecksFailed(
            "; ".join(f"{check}: {observed}" for check, observed in failures)
        )
