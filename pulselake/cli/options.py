"""Define the CLI commands and options. Invalid arguments are reported before Spark starts."""

from __future__ import annotations

import pkgutil
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pulselake.catalog import parse_query_settings, discover_queries
from pulselake.cli import commands
from pulselake.metrics import DEFAULT_METRICS
from pulselake.periods import RunWindow, to_instant
from pulselake.plans.runs import DEFAULT_LOOKBACK_DAYS
from pulselake.quality.audits import SqlCheck, parse_sql_checks
from pulselake.sources.extraction import CallPolicy
from pulselake.warehouse.user_reports import UserReport

DESCRIPTION = "Load wearable readings into a Parquet warehouse, keep its reports up to date, check it and query it."

AddCommand = Callable[..., ArgumentParser]


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse options, including the ``command`` handler and the derived ``window``, ``call_policy`` and ``settings``."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    args = vars(options)
    try:
        options.window = RunWindow(args.get("start_date"), args.get("end_date"))
        options.call_policy = CallPolicy(
            connections=args.get("connections"), days_per_call=args.get("days_per_call")
        )
        if "complete" in args:
            options.complete(options)
    except ValueError as error:
        parser.error(str(error))
    return options


def _resolve_query_settings(options: Namespace) -> None:
    options.settings = parse_query_settings(
        discover_queries()[options.name], dict(options.settings)
    )


def _resolve_report(options: Namespace) -> None:
    options.report = UserReport(options.name, options.sql, options.key)


def _check_run_source(options: Namespace) -> None:
    if bool(options.fetch or options.landing) != bool(options.feeds):
        raise ValueError("--feeds goes together with --fetch or --landing")
    if bool(options.fetch) != bool(options.subjects):
        raise ValueError("--fetch and --subjects go together")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="pulselake", description=DESCRIPTION)
    parser.add_argument("--master", help="Spark master, if not started by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        name: str,
        handler: Callable[[Namespace], None],
        *shared_options: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for add_options in shared_options:
            add_options(subparser)
        return subparser

    for add_group in (_add_refresh_commands, _add_load_commands, _add_read_commands):
        add_group(add)
    return parser


def _add_refresh_commands(add: AddCommand) -> None:
    now = datetime.now(UTC)

    daily = add("daily", commands.refresh_yesterday, _add_run_options)
    daily.add_argument(
        "--run-date", type=to_instant, default=now, help="default: today"
    )

    sweep = add("sweep", commands.sweep_late_data, _add_run_options)
    sweep.add_argument("--as-of", type=to_instant, default=now, help="default: today")
    sweep.add_argument(
        "--lookback-days",
        type=_parse_positive_int,
        default=DEFAULT_LOOKBACK_DAYS,
        help="default: %(default)s",
    )

    refresh = add(
        "refresh", commands.refresh_window, _add_run_options, _add_window_options
    )
    refresh.add_argument(
        "--metrics", nargs="+", help="leave all other metrics as they are"
    )
    refresh.add_argument(
        "--full-refresh",
        action="store_true",
        help="discard staging and reports outside the window",
    )

    report = add(
        "report", commands.store_report, _add_warehouse_option, _add_window_options
    )
    report.set_defaults(complete=_resolve_report)
    report.add_argument("name", metavar="NAME")
    report.add_argument("sql", type=_read_text_file, metavar="FILE")
    report.add_argument(
        "--key",
        required=True,
        help="the date or timestamp column by which a window is replaced",
    )
    report.add_argument(
        "--full-refresh",
        action="store_true",
        help="discard the rows outside the window",
    )

    add("changed", commands.refresh_appended, _add_warehouse_option)
    add(
        "gaps",
        commands.refetch_gaps,
        _add_warehouse_option,
        _add_window_options,
        _add_fetch_options,
    )
    add(
        "requested",
        commands.refresh_requested,
        _add_warehouse_option,
        _add_requests_option,
        _add_feeds_option,
    )
    add("publish", commands.publish_checked, _add_warehouse_option, _add_window_options)


def _add_load_commands(add: AddCommand) -> None:
    add(
        "extract",
        commands.extract_requested,
        _add_requests_option,
        _add_fetch_options,
        _add_landing_option,
    )

    catalogs = add("catalogs", commands.fetch_catalogs, _add_warehouse_option)
    catalogs.add_argument(
        "--subjects", required=True, help="Parquet table of the accounts to ask about"
    )
    catalogs.add_argument(
        "--list-sources",
        required=True,
        type=_resolve_callable,
        help="MODULE:FUNCTION that asks the service",
    )

    bootstrap = add("bootstrap", commands.start_warehouse, _add_warehouse_option)
    bootstrap.add_argument("--raw", required=True, help="Parquet table of raw points")

    add(
        "stream",
        commands.stream_responses,
        _add_stream_options,
        _add_landing_option,
        _add_feeds_option,
    )
    add("follow", commands.follow_raw_log, _add_stream_options).add_argument(
        "job", choices=commands.RAW_LOG_STREAMS
    )

    compact = add("compact", commands.compact, _add_warehouse_option)
    compact.add_argument(
        "--horizon",
        type=to_instant,
        required=True,
        help="keep every row extracted from then on",
    )
    erase = add("erase", commands.erase, _add_warehouse_option)
    erase.add_argument(
        "--accounts",
        required=True,
        help="Parquet table of the subject_id values to erase",
    )

    add("archive", commands.archive_window, _add_archive_options)
    restore = add("restore", commands.restore_window, _add_archive_options)
    restore.add_argument(
        "--metrics",
        nargs="+",
        default=DEFAULT_METRICS,
        help=f"default: {' '.join(DEFAULT_METRICS)}",
    )


def _add_read_commands(add: AddCommand) -> None:
    _add_window_options(
        add("check", commands.check, _add_warehouse_option, _add_custom_checks_option),
        required=False,
    )

    sql = add(
        "sql",
        commands.run_sql,
        _add_warehouse_option,
        _add_window_options,
        _add_output_option,
    )
    sql.add_argument("sql", type=_read_text_file, metavar="FILE")

    view = add("view", commands.publish_view, _add_warehouse_option)
    view.add_argument("--name", default="current_points", help="default: %(default)s")

    query = add("query", commands.run_query, _add_output_option)
    query.set_defaults(complete=_resolve_query_settings)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--data", required=True, help="folder of input tables, or a warehouse"
    )
    query.add_argument(
        "--set",
        dest="settings",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="a date, threshold or other argument of the query; a window is START/END and a list A,B",
    )

    add("list", commands.list_queries)


def _add_warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")


def _add_custom_checks_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--custom",
        type=_load_sql_checks,
        default=[],
        metavar="FILE",
        help="TOML file of your SQL checks",
    )


def _add_requests_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--requests", required=True, help="Parquet table of run requests"
    )


def _add_feeds_option(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--feeds", required=required, help="the feeds to load, as CSV or Parquet"
    )


def _add_landing_option(parser: ArgumentParser) -> None:
    parser.add_argument("--landing", required=True, help="folder of landed responses")


def _add_fetch_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--fetch",
        required=True,
        type=_resolve_callable,
        help="MODULE:FUNCTION that calls the service",
    )
    _add_feeds_option(parser)
    _add_api_call_options(parser)


def _add_api_call_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--connections",
        type=_parse_positive_int,
        help="calls at once; by default one per core",
    )
    parser.add_argument(
        "--days-per-call",
        type=_parse_positive_int,
        help="split longer windows into several calls",
    )


def _add_run_options(parser: ArgumentParser) -> None:
    _add_warehouse_option(parser)
    parser.set_defaults(complete=_check_run_source)
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--fetch",
        type=_resolve_callable,
        help="first fetch the days through this MODULE:FUNCTION",
    )
    source_group.add_argument(
        "--landing", help="first ingest the responses in this folder"
    )
    parser.add_argument("--subjects", help="Parquet table of the accounts to fetch")
    _add_feeds_option(parser, required=False)
    _add_api_call_options(parser)
    _add_custom_checks_option(parser)
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop before the reports if any check fails",
    )
    parser.add_argument(
        "--run-name",
        help="lets a restart under the same name skip the steps that were finished",
    )


def _add_stream_options(parser: ArgumentParser) -> None:
    _add_warehouse_option(parser)
    parser.add_argument(
        "--batch-bytes",
        type=_parse_positive_int,
        default=2**40,
        help="most input to take in one batch",
    )


def _add_archive_options(parser: ArgumentParser) -> None:
    _add_warehouse_option(parser)
    _add_window_options(parser)
    parser.add_argument(
        "--archive", required=True, help="root folder of the monthly archive"
    )


def _add_window_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--start-date",
        type=to_instant,
        required=required,
        help="first UTC date or time",
    )
    parser.add_argument(
        "--end-date",
        type=to_instant,
        required=required,
        help="first UTC date or time left out",
    )


def _add_output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; by default its first rows are shown",
    )


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) == 0:
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _resolve_callable(name: str) -> Callable:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise ArgumentTypeError(str(error)) from error


def _read_text_file(path: str) -> str:
    try:
        return Path(path).read_text(encoding="utf-8")
    except OSError as error:
        raise ArgumentTypeError(str(error)) from error


def _load_sql_checks(path: str) -> list[SqlCheck]:
    try:
        return parse_sql_checks(_read_text_file(path))
    except ValueError as error:
        raise ArgumentTypeError(f"{path}: {error}") from error
