"""Split a corpus into contiguous shards of nearly equal byte size.

A document's shard is determined by its byte offset in ``doc_id`` order. This global prefix sum is computed
as the total of all preceding range partitions plus a running sum within the document's partition, so no
task processes more than one partition. Totals use only keys and sizes, so the text is shuffled only once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pulselake.llm.columns import get_temp_column_name, encode_utf8
from pulselake.session import materialize

RECORD_OVERHEAD_BYTES = 8


@dataclass(frozen=True)
class _RangePartitions:
    """A literal array of each range partition's ``first`` key and its starting offsets in ``bytes`` and ``rows``."""

    table: Column
    count: int
    total_bytes: int

    def index_of(self, key: Column) -> Column:
        """Binary search for the last range that starts at or before ``key``."""
        steps = F.lit([2**bit for bit in range(self.count.bit_length(), -1, -1)])

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(self.table, index + step)["first"] <= key, index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)


def assign_shards(
    documents: DataFrame, num_shards: int, overhead_bytes: int = RECORD_OVERHEAD_BYTES
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of ``text`` plus ``overhead_bytes``) and zero-based ``shard`` and ``slot`` columns.

    The corpus is divided into equal byte ranges, and each document is assigned by its midpoint offset. A shard
    therefore deviates from the target size by at most the size of the largest document. A document larger than
    the target size can leave a shard empty.

    Null ids sort first, and ties are broken by a hash of the text. Duplicate rows each get their own slot and are
    spread across tasks if there are too many for one. Empty input produces empty output.
    """
    if num_shards < 1 or overhead_bytes < 1:
        raise ValueError("shards and overhead must be at least 1")
    key_col = get_temp_column_name(documents, "key")
    rank_col = get_temp_column_name(documents, "rank")
    tiebreakers = F.xxhash64("text").alias("content"), F.lit(0).cast("long").alias(
        "copy"
    )
    keyed = documents.withColumn(key_col, F.struct("doc_id", *tiebreakers))
    keyed = keyed.withColumn(
        "size", F.octet_length(encode_utf8("text")).cast("long") + overhead_bytes
    )
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keyed, sizes = _salt_hot_keys(keyed, key_col, num_partitions)
    ranges = _measure_ranges(sizes, key_col, num_partitions)

    first_ranks = dict(
        _add_shard_and_rank(sizes, key_col, rank_col, ranges, num_shards)
        .groupBy("shard")
        .agg(F.min(rank_col))
        .collect()
    )
    first_rank = F.get(
        F.lit([first_ranks.get(shard, 0) for shard in range(num_shards)]),
        F.col("shard"),
    )
    return (
        _add_shard_and_rank(keyed, key_col, rank_col, ranges, num_shards)
        .withColumn("slot", F.col(rank_col) - first_rank)
        .drop(key_col, rank_col)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to the new directory ``path``, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _salt_hot_keys(
    keyed: DataFrame, key_col: str, num_partitions: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``keyed`` with hot keys salted in their ``copy`` field, along with its materialized keys and sizes.

    A key is hot if it would fill a partition by itself. There are fewer than ``num_partitions`` hot keys, which
    bounds the broadcast size. Salted rows are materialized so that their salts are stable across reads.
    """
    sizes = materialize(keyed.select(key_col, "size"))
    is_hot_key = F.col("count") > max(1, sizes.count() / num_partitions)
    hot_keys = materialize(
        sizes.groupBy(key_col).count().filter(is_hot_key).select(key_col)
    )
    if hot_keys.isEmpty():
        return keyed, sizes
    salted_key = F.col(key_col).withField("copy", F.monotonically_increasing_id())
    salted = materialize(
        keyed.join(F.broadcast(hot_keys), key_col, "left_semi").withColumn(
            key_col, salted_key
        )
    )
    unsalted, unsalted_sizes = (
        df.join(F.broadcast(hot_keys), key_col, "left_anti") for df in (keyed, sizes)
    )
    return unsalted.unionByName(salted), unsalted_sizes.unionByName(
        salted.select(key_col, "size")
    )


def _measure_ranges(
    sizes: DataFrame, key_col: str, num_partitions: int
) -> _RangePartitions:
    """Compute each range partition's lower bound and offsets as literals, so they are stable across task retries."""
    partition_totals = (
        sizes.repartitionByRange(num_partitions, key_col)
        .groupBy(F.spark_partition_id())
        .agg(
            F.min(key_col).alias("first"),
            F.sum("size").alias("own_bytes"),
            F.count("*").alias("own_rows"),
        )
    )
    preceding_window = Window.orderBy("first").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = {
        name: F.coalesce(F.sum(f"own_{name}").over(preceding_window), F.lit(0))
        for name in ("bytes", "rows")
    }
    entries = partition_totals.withColumns(offsets)
    table_expr = F.to_json(F.sort_array(F.collect_list(F.struct("first", *offsets))))
    table_json, count, total_bytes = entries.agg(
        table_expr, F.count("*"), F.sum("own_bytes")
    ).first()
    return _RangePartitions(
        F.from_json(
            F.lit(table_json), ArrayType(entries.select("first", *offsets).schema)
        ),
        count,
        total_bytes or 1,
    )


def _add_shard_and_rank(
    df: DataFrame,
    key_col: str,
    rank_col: str,
    ranges: _RangePartitions,
    num_shards: int,
) -> DataFrame:
    """Add ``shard`` and ``rank_col``, the row's zero-based position in the whole corpus."""
    range_col = get_temp_column_name(df, "range")
    offsets = F.get(ranges.table, F.col(range_col))
    running_window = (
        Window.partitionBy(range_col)
        .orderBy(key_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = (
        offsets["bytes"]
        + F.sum("size").over(running_window)
        - F.shiftright(F.col("size") + 1, 1)
    )
    shard = F.call_function(
        "div", midpoint.cast("decimal(20, 0)") * num_shards, F.lit(ranges.total_bytes)
    )
    new_columns = {
        "shard": shard.cast("int"),
        rank_col: offsets["rows"] + F.count("*").over(running_window) - 1,
    }
    # Hash partitioning on the range index would give some tasks several ranges and others none.
    partitioned = df.withColumn(
        range_col, ranges.index_of(F.col(key_col))
    ).repartitionById(max(ranges.count, 1), range_col)
    return partitioned.withColumns(new_columns).drop(range_col)
