"""Read and write manually maintained lookup tables as CSV files with a header. Values round-trip losslessly."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Use RFC 4180 quoting. By default, Spark escapes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_seed(df: DataFrame, path: str) -> None:
    """Write a lookup table to a new directory, with nulls as empty fields and empty strings as ``""``."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a lookup table, failing if the header or any row does not match ``schema``."""
    # The default nullValue is the empty string, which would also convert quoted empty fields to null.
    null_sentinel = uuid.uuid4().hex
    return spark.read.options(**_CSV_OPTIONS).csv(
        path,
        schema,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
    )


def load_seed(
    spark: SparkSession, path: str, schema: str, table_path: str
) -> DataFrame:
    """Validate a lookup table, write it as Parquet to the new directory ``table_path`` and return the stored table."""
    read_seed(spark, path, schema).write.parquet(table_path)
    return spark.read.schema(schema).parquet(table_path)
