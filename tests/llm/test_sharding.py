import zlib
from collections import Counter
from itertools import accumulate

from pulselake.llm import queries
from pulselake.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    prose,
    read_rows,
)
from tests.task_metrics import measure_rows_per_task


def places(sizes: list[int], n_shards: int) -> list[tuple[int, int]]:
    """Return the expected (shard, slot) for each row size, computed in a single sequential pass."""
    rows_per_shard, assignments = Counter(), []
    for offset, size in zip(accumulate(sizes, initial=0), sizes):
        shard = (offset + size // 2) * n_shards // sum(sizes)
        assignments.append((shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
    return assignments


def test_shard_assignment_matches_sequential_reference_on_edge_cases(spark):
    rows = [
        (min(doc_id, 200), prose(doc_id, 5 * doc_id)) for doc_id in range(300)
    ] + make_edge_case_rows()
    actual = collect_and_check_passthrough(
        assign_shards(documents(spark, rows, "shard", "size", "slot"), 7)
    )
    actual.sort(key=lambda row: (row["shard"], row["slot"]))
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [(row["shard"], row["slot"]) for row in actual] == places(
        [len((row["text"] or "").encode()) + 8 for row in actual], 7
    )


def test_heavily_duplicated_rows_do_not_cause_task_skew(spark):
    session, actual = spark.newSession(), []
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(doc_id, "x" * (doc_id % 50)) for doc_id in range(1000)] + [
        (None, None),
        (500, "again"),
    ] * 1000
    corpus_df = documents(session, rows, "copy", "count")
    rows_per_task = measure_rows_per_task(
        session,
        lambda: actual.extend(
            collect_and_check_passthrough(assign_shards(corpus_df, 7))
        ),
    )
    assert max(map(max, rows_per_task)) < len(rows) / 10

    actual.sort(key=lambda row: (row["shard"], row["slot"]))
    assert [row["doc_id"] for row in actual] == [None] * 1000 + sorted(
        [*range(1000), *[500] * 1000]
    )
    assert [(row["shard"], row["slot"]) for row in actual] == places(
        [len(row["text"] or "") + 8 for row in actual], 7
    )


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, [(doc_id, "é") for doc_id in range(9)]), 3),
        f"{tmp_path}/shards",
    )
    assert sorted(
        spark.read.parquet(f"{tmp_path}/shards/shard=1")
        .select("doc_id", "slot")
        .collect()
    ) == [(3, 0), (4, 1), (5, 2)]


def test_query_matches_sequential_reference(spark, small_data):
    rows = [
        (doc_id, text.encode())
        for doc_id, text in sorted(read_rows(small_data, "documents", "doc_id", "text"))
    ]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes", *assignment, None)
        for (doc_id, text), assignment in zip(
            rows, places([len(text) + 8 for _, text in rows], 24)
        )
    ]
    assert sorted(queries.balanced_shards(spark, small_data).collect()) == expected
