"""Strict JSON parsing of API response bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_corrupt",
}


def parse_body(responses_df: DataFrame, body_schema: str) -> DataFrame:
    """Parse ``body`` into a struct or map ``payload`` column, null unless the body is exactly one JSON object.

    By default, Spark returns partial results for malformed JSON and ignores trailing content, so the
    body is parsed as a single-element array. A second check appends another element to verify that
    the body does not close the array itself and inject content into the wrapper.
    """
    wrapped = F.concat(F.lit('{"payload":['), "body", F.lit("]}"))
    parsed = F.from_json(
        wrapped, f"payload ARRAY<{body_schema}>, _corrupt STRING", _STRICT_JSON_OPTIONS
    )
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "body", F.lit(",0]"))) == 2
    )
    is_valid = (
        F.col("_corrupt").isNull() & (F.size("payload") == 1) & F.col("_stays_inside")
    )
    # The generator blocks predicate pushdown, which would otherwise reparse the JSON for each downstream filter.
    parse_result = F.struct(
        parsed.alias("_parsed"), is_single_value.alias("_stays_inside")
    )
    return (
        responses_df.select("*", F.inline_outer(F.array(parse_result)))
        .select("*", "_parsed.*")
        .withColumn("payload", F.when(is_valid, F.get("payload", 0)))
        .drop("_parsed", "_stays_inside", "_corrupt")
    )
