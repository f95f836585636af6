"""Discover built-in queries: public functions in the ``queries`` modules that take ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Collection, Mapping
from datetime import date
from importlib import import_module
from typing import get_type_hints

from pyspark.sql import DataFrame

from pulselake.periods import Moment, RunWindow, to_instant

Query = Callable[..., DataFrame]

_PACKAGES = (
    "sources",
    "plans",
    "warehouse",
    "quality",
    "diagnostics",
    "insights",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the queries that require only ``spark`` and ``data_dir``, keyed by name in package order."""
    modules = (import_module(f"pulselake.{package}.queries") for package in _PACKAGES)
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if _is_query(value)
    }


def parse_query_settings(
    query: Query, raw_settings: Mapping[str, str]
) -> dict[str, object]:
    """Parse string settings into keyword arguments for ``query``, using its type hints."""
    parsers = {
        str: str,
        str | None: str,
        int: int,
        float: float,
        bool: _read_switch,
        date: date.fromisoformat,
        Moment: to_instant,
        RunWindow: RunWindow.parse,
        Collection[str]: lambda text: text.split(","),
    }
    types = {
        name: hint
        for name, hint in get_type_hints(query).items()
        if hint in parsers and name != "data_dir"
    }
    if unknown := sorted(raw_settings.keys() - types.keys()):
        raise ValueError(
            f"{query.__name__} has no setting {unknown[0]}; it has {', '.join(types) or 'none'}"
        )
    return {name: parsers[types[name]](text) for name, text in raw_settings.items()}


def _read_switch(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError(f"{text!r} is neither true nor false")
    return text == "true"


def _is_query(value: object) -> bool:
    if not inspect.isfunction(value):
        return False
    parameters = inspect.signature(value).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
