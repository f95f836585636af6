"""Lookup joins and group aggregates that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 128 * 2**20

# A lookup is replicated once per salt. A group only uses the salts present in its rows, so it can afford more.
LOOKUP_SALTS = 64
GROUP_SALTS = 4096


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast limit, using its JSON size to approximate its hash table size."""
    row_bytes = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def has_hot_key(df: DataFrame, *key: str) -> bool:
    """Return whether one ``key`` may exceed an average shuffle partition. Counts are per hash bucket, not per key."""
    counts_df = df.groupBy(F.pmod(F.hash(*key), GROUP_SALTS)).count()
    total_rows, max_rows = (
        counts_df.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    return max_rows - total_rows / GROUP_SALTS > total_rows / int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def join_lookup(df: DataFrame, lookup_df: DataFrame, *key: str) -> DataFrame:
    """Left-join ``lookup_df``, which must be unique on ``key``, so no row is dropped or duplicated.

    The lookup is measured first and broadcast only if it is small. Otherwise rows are salted by source
    partition id, which distributes even identical rows and is deterministic across task retries.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(key), "left")
    salted_df = df.withColumn("_salt", F.spark_partition_id() % LOOKUP_SALTS)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(LOOKUP_SALTS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*key, "_salt"], "left").drop(
        "_salt"
    )


def enable_skew_split(side: DataFrame) -> DataFrame:
    """Rebalance one ``side`` of a join so adaptive query execution (AQE) can split a hot key on the other.

    AQE only splits skewed partitions when both sides come directly from a shuffle, and a side that was
    just grouped by the join key would not be shuffled again.
    """
    return side.hint("rebalance")


def with_group_aggregate(
    df: DataFrame,
    key: str,
    salt_by: str,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add column ``name`` with ``value`` aggregated per ``key`` using ``F.min``, ``F.max`` or ``F.sum``.

    Equivalent to a window over the non-null ``key``, but each group is first reduced to one row per salt.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), GROUP_SALTS))
    partials_df = (
        salted_df.withColumn(name, value)
        .groupBy(key, "_salt")
        .agg(agg_func(name).alias(name))
    )
    totals_df = partials_df.withColumn(
        name, agg_func(name).over(Window.partitionBy(key))
    )
    return salted_df.join(totals_df, [key, "_salt"]).select(*df.columns, name)
