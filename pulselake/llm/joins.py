"""Join a corpus to a much smaller table, choosing the join strategy from the table's measured size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.columns import get_temp_column_name
from pulselake.operators.skew import fits_broadcast

# Each salted key gets at most 1 / _SALT_RESOLUTION of the rows, so fewer than this many keys are ever split.
_SALT_RESOLUTION = 2**16
_MIN_ROWS_PER_SALT = 256


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough. The size check scans it, so materialize it first."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the ``value`` from ``lookup_df`` for each row's ``join_key``, or null if unmatched.

    ``lookup_df`` must be materialized and have one row per non-null ``key``, with ``n_rows`` estimating how
    many rows of ``df`` have that key. If it is too large to broadcast, each hot key is salted in proportion
    to its row count, and rows with a null key are spread across partitions.
    """
    entry_col = get_temp_column_name(df, "entry")
    entry = F.col(entry_col)
    if fits_broadcast(lookup_df):
        joined = df.join(
            F.broadcast(lookup_df.select(F.struct("key", "value").alias(entry_col))),
            join_key == entry.key,
            "left",
        )
        return joined.withColumn(output_col, entry.value).drop(entry_col)

    rows_per_salt = max(
        _MIN_ROWS_PER_SALT,
        (lookup_df.agg(F.sum("n_rows")).first()[0] or 0) / _SALT_RESOLUTION,
    )
    lookup_df = lookup_df.withColumn(
        "salts", F.greatest(F.ceil(F.col("n_rows") / rows_per_salt), F.lit(1))
    )
    hot_col = get_temp_column_name(df, "hot")
    salt_col = get_temp_column_name(df, "salt")
    hot_keys = lookup_df.filter(F.col("salts") > 1).select(
        F.struct("key", "salts").alias(hot_col)
    )
    num_salts = F.when(join_key.isNull(), _SALT_RESOLUTION).otherwise(
        F.coalesce(F.col(hot_col).salts, F.lit(1))
    )
    salted = df.join(F.broadcast(hot_keys), join_key == F.col(hot_col).key, "left")
    salted = salted.withColumn(salt_col, F.pmod(_row_hash(df), num_salts)).drop(hot_col)
    replicated = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    replicated = replicated.select(F.struct("key", "salt", "value").alias(entry_col))
    joined = salted.join(
        replicated.hint("merge"),
        (join_key == entry.key) & (F.col(salt_col) == entry.salt),
        "left",
    )
    return joined.withColumn(output_col, entry.value).drop(entry_col, salt_col)


def _row_hash(df: DataFrame) -> Column:
    """Hash all columns except those containing maps, which Spark cannot hash."""
    escaped_names = (
        name.replace("`", "``") for name, dtype in df.dtypes if "map<" not in dtype
    )
    return F.xxhash64(*(F.col(f"`{name}`") for name in escaped_names))
