"""Refresh staging and the reports for a period.

Each step reads only stored tables and overwrites its output, so runs are idempotent and can be
retried after a failure at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.functions.points import is_any_metric
from pulselake.functions.times import utc_midnight
from pulselake.metrics import POINT_KEY, SLEEP
from pulselake.operators.frames import union_by_name
from pulselake.operators.skew import has_hot_key
from pulselake.operators.staging import repartition_by_time_range, staged_points
from pulselake.periods import ALL_TIME, Period
from pulselake.plans.ingest import ingest
from pulselake.plans.runs import Run, run_step_once
from pulselake.quality.audits import SqlCheck, run_sql_checks
from pulselake.quality.rules import check_table, require_passed
from pulselake.session import bounded_tasks, run_concurrently
from pulselake.sources.feeds import Feed, filter_feeds_by_metrics
from pulselake.warehouse.layout import (
    CHECK_RESULTS,
    DAILY,
    RAW,
    REPORTS,
    SLEEP_STAGE_HOURS,
    STAGING,
    WEEKLY,
    Warehouse,
    expand_to_table_grain,
)
from pulselake.warehouse.table import Table, TableSpec

CHECKED_REPORTS = (DAILY, WEEKLY)
CHECKED_TABLES = (STAGING, *CHECKED_REPORTS)

OnWritten = Callable[[str], object]
"""Called with ``raw``, ``staging`` or ``reports`` once that layer is written, e.g. to trigger downstream jobs."""


def _noop_on_written(layer: str) -> None:
    pass


def load(
    warehouse: Warehouse,
    responses: DataFrame,
    feeds: Sequence[Feed],
    run: Run,
    *,
    strict: bool = False,
    checks: Sequence[SqlCheck] = (),
    on_written: OnWritten = _noop_on_written,
) -> DataFrame:
    """Ingest the ``responses`` for the run's metrics, then call :func:`refresh`."""
    run_step_once(
        warehouse,
        run,
        RAW.name,
        lambda: ingest(
            warehouse, responses, filter_feeds_by_metrics(feeds, run.metrics)
        ),
    )
    on_written(RAW.name)
    return refresh(warehouse, run, strict=strict, checks=checks, on_written=on_written)


def refresh(
    warehouse: Warehouse,
    run: Run,
    *,
    strict: bool = False,
    checks: Sequence[SqlCheck] = (),
    on_written: OnWritten = _noop_on_written,
) -> DataFrame:
    """Refresh staging from the raw log and the reports from staging. Return the recorded check results.

    Custom ``checks`` run after staging is written and can query the full tables by name. If a blocking check
    fails, all results are recorded before the error is raised, and the reports are left unchanged. With ``strict``,
    all custom checks and staging's declared checks are blocking; otherwise the declared checks never block.
    """
    run_step_once(warehouse, run, STAGING.name, lambda: refresh_staging(warehouse, run))
    on_written(STAGING.name)
    results = []
    if strict or checks:
        results.append(record_checks(warehouse, [STAGING], run.period, checks, strict))
        observed_detail = F.coalesce("detail", F.col("observed").cast("string"))
        require_passed(
            results[0].filter("blocking").withColumn("observed", observed_detail)
        )
    run_step_once(warehouse, run, "reports", lambda: refresh_reports(warehouse, run))
    on_written("reports")
    results.append(
        record_checks(
            warehouse, CHECKED_REPORTS if results else CHECKED_TABLES, run.period
        )
    )
    return union_by_name(results)


def bootstrap(warehouse: Warehouse, raw: DataFrame) -> Warehouse:
    """Populate an empty warehouse from an external raw log.

    If this fails after the raw log is written, recover by running :func:`refresh` over ``ALL_TIME``.
    """
    if warehouse[RAW].days():
        raise ValueError(f"the warehouse at {warehouse.root} already has a raw log")

    def derive_layers() -> None:
        refresh_staging(warehouse, Run(), raw)
        refresh_reports(warehouse, Run())

    with bounded_tasks(raw):
        run_concurrently(
            warehouse.spark, derive_layers, lambda: warehouse[RAW].add_untracked(raw)
        )
    return warehouse


def refresh_staging(
    warehouse: Warehouse, run: Run, raw: DataFrame | None = None
) -> None:
    """Overwrite the staging rows in the run's scope with the latest points from ``raw`` (default: the stored log).

    Uses one shuffle, or two when a hot key's duplicates would overload a task and must be pre-aggregated.
    """
    raw = warehouse[RAW].read(run.period) if raw is None else raw
    versions = raw.filter(run.period.holds(F.col("start_time")))
    if run.metrics is not None:
        versions = versions.filter(is_any_metric(run.metrics))
    with bounded_tasks(raw):
        is_balanced = not has_hot_key(versions, *POINT_KEY)
        points = staged_points(
            repartition_by_time_range(versions) if is_balanced else versions, run.period
        )
        _write_run_output(warehouse[STAGING], points, run, is_spread=is_balanced)


def refresh_report(
    warehouse: Warehouse, report: TableSpec, run: Run, points: DataFrame
) -> None:
    """Recompute the days or weeks that overlap the run's period from the staged ``points``."""
    if (
        report == SLEEP_STAGE_HOURS
        and run.metrics is not None
        and SLEEP not in run.metrics
    ):
        return
    in_period = expand_to_table_grain(run.period, report).holds(F.col("start_time"))
    _write_run_output(warehouse[report], REPORTS[report](points.filter(in_period)), run)


def refresh_reports(
    warehouse: Warehouse, run: Run, reports: Collection[TableSpec] = tuple(REPORTS)
) -> None:
    """Refresh ``reports`` concurrently from staging, listing its files once and pruning partitions per report."""
    staged = warehouse[STAGING].read(run.period.whole_weeks(), with_day=True)

    def refresh_one(report: TableSpec) -> None:
        partition_filter = expand_to_table_grain(run.period, report).holds(
            utc_midnight(STAGING.day)
        )
        refresh_report(warehouse, report, run, staged.filter(partition_filter))

    with bounded_tasks(staged):
        run_concurrently(
            warehouse.spark, *(partial(refresh_one, report) for report in reports)
        )


def check_warehouse(
    warehouse: Warehouse,
    tables: Sequence[TableSpec] = CHECKED_TABLES,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Evaluate the declared checks on the rows a run over ``period`` writes, without reloading or modifying data.

    Every key includes a time column, so duplicates cannot span periods and historical data need not be rechecked.
    """
    return union_by_name(
        check_table(
            spec.name,
            warehouse[spec].read(expand_to_table_grain(period, spec)),
            spec.rules,
        )
        for spec in tables
    )


def record_checks(
    warehouse: Warehouse,
    tables: Sequence[TableSpec],
    period: Period,
    custom_checks: Sequence[SqlCheck] = (),
    strict: bool = False,
) -> DataFrame:
    """Run :func:`check_warehouse` and ``custom_checks``, and append the results to ``check_results``."""
    results = check_warehouse(warehouse, tables, period)
    results = results.withColumns(
        {"blocking": F.lit(strict), "detail": F.lit(None).cast("string")}
    )
    if custom_checks:
        result_columns = {
            name: F.col(name).try_cast("long") for name in ("observed", "expected")
        } | {
            "blocking": F.col("check_name").isin(
                [check.name for check in custom_checks if check.blocking or strict]
            ),
            "detail": F.format_string(
                "observed %s, expected %s", "observed", "expected"
            ),
        }
        custom_results = run_sql_checks(
            warehouse.spark, warehouse.layers_by_name(), custom_checks
        ).withColumns(result_columns)
        results = results.unionByName(custom_results, allowMissingColumns=True)
    # Collect the results (one row per check) so they remain readable after a later run overwrites the source files.
    with bounded_tasks(warehouse[STAGING].read(period)):
        collected_results = warehouse.spark.createDataFrame(results.toArrow())
    audit_columns = {
        "checked_at": F.lit(datetime.now(UTC)),
        "period": F.lit(str(period)),
    }
    warehouse[CHECK_RESULTS].append(collected_results.withColumns(audit_columns))
    return collected_results


def _write_run_output(
    table: Table, df: DataFrame, run: Run, is_spread: bool = False
) -> None:
    filter_by_metric = run.metrics is not None and "data_type" in table.schema.names
    if run.full_refresh and not filter_by_metric:
        table.rebuild(df, is_spread=is_spread)
    else:
        period = (
            ALL_TIME
            if run.full_refresh
            else expand_to_table_grain(run.period, table.spec)
        )
        table.replace(
            df,
            period,
            is_any_metric(run.metrics) if filter_by_metric else None,
            is_spread=is_spread,
        )
