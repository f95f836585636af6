"""Parsers and formatters for the service's wire format and run parameters. Malformed input parses to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.functions.times import nanos_to_timestamp

# The range of full years representable as non-negative epoch nanoseconds in a signed 64-bit integer.
FIRST_YEAR, LAST_YEAR = 1970, 2261


def parse_nanos(text: Column) -> Column:
    """Parse epoch nanoseconds from a string of ASCII digits only. The value must fit in a signed 64-bit integer."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def parse_run_date(text: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format, within the years that the service supports."""
    parsed_date = F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )
    return F.when(F.year(parsed_date).between(FIRST_YEAR, LAST_YEAR), parsed_date)


def format_range(start_nanos: Column, end_nanos: Column) -> Column:
    """Format a half-open time range as the service's range ID: ``START-END`` in epoch nanoseconds."""
    return F.concat(start_nanos.cast("string"), F.lit("-"), end_nanos.cast("string"))


def parse_range(range_id: Column) -> tuple[Column, Column]:
    """Parse a range ID from :func:`format_range` into start and end timestamps."""
    start, end = (
        parse_nanos(F.substring_index(range_id, "-", side)) for side in (1, -1)
    )
    return nanos_to_timestamp(start), nanos_to_timestamp(end)


def first_value_or_zero(values: Column, value_field: Column) -> Column:
    """Extract ``value_field`` from a point's first value, defaulting to 0 as the service omits zero-valued fields."""
    first = F.get(values, 0)
    value = F.when(
        value_field == "intVal", first["intVal"].try_cast("double")
    ).otherwise(first["fpVal"])
    return F.coalesce(value, F.lit(0.0))


def point_to_json(point: Column) -> Column:
    """Serialize a parsed point's declared fields to JSON, converting each ``intVal`` back to a number."""
    return F.regexp_replace(F.to_json(point), r'("intVal":)"(-?[0-9]+)"', "$1$2")
