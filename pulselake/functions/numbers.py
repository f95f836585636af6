"""Numeric column helpers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAMED_VALUE_SCHEMA = "STRUCT<value DOUBLE, name STRING>"


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp ``value`` to ``[low, high]`` to limit the influence of outliers."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def argmax_key(values: Mapping[str, Column]) -> Column:
    """Return the key of the largest value in ``values``. Nulls sort lowest."""
    return F.greatest(
        *(
            F.struct(value, F.lit(name)).cast(_NAMED_VALUE_SCHEMA)
            for name, value in values.items()
        )
    )["name"]


def count_distinct_small(value: Column) -> Column:
    """Count a group's distinct integers from 0 to 63, using a bitmask to avoid a distinct count's extra shuffle."""
    return F.bit_count(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), value))
    ).cast("long")
