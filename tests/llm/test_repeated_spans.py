import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulselake.llm import queries, repeated_spans
from pulselake.llm.arrays import flatten_bytes, extract_substrings
from pulselake.llm.prefix_free import PrefixFreeParser
from pulselake.llm.repeated_spans import remove_repeated_spans
from tests.llm.brute_force import find_repeated_ranges, sha256
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    prose,
    read_rows,
)

BYTE_FRAGMENTS = st.sampled_from(
    [b"a", b"\0", b"\xff", b"ab" * 9, b"\0" * 17, b"the quick brown fox jumps"]
)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(BYTE_FRAGMENTS, max_size=12).map(b"".join), min_size=1, max_size=4
    ),
    st.integers(16, 40),
)
def test_prefix_free_parse_yields_all_windows_in_sorted_order(texts, depth):
    parser, (data, bounds) = PrefixFreeParser(depth), flatten_bytes(pa.array(texts))
    parse = parser.parse(data, bounds)
    phrases = extract_substrings(data, parse.first, parse.last - parse.first + depth)
    phrase_indices, offsets, is_repeat = parser.sorted_windows(
        phrases, parse.trigger - parse.first
    )
    windows = [
        data[start : start + depth].tobytes()
        for start in parse.first[phrase_indices] + offsets
    ]
    assert windows == sorted(
        text[start : start + depth]
        for text in texts
        for start in range(len(text) - depth + 1)
    )
    assert is_repeat.tolist() == [
        current == previous for current, previous in zip(windows, [None, *windows])
    ]


def collect_removed_spans(spark, rows, *args):
    corpus_df = documents(spark, rows, "n_bytes", "content")
    actual = collect_and_check_passthrough(
        remove_repeated_spans(corpus_df.withColumn("original", corpus_df.text), *args)
    )
    assert len(actual) == len(rows) and all(
        row["n_bytes"] - row["n_removed"] == len(row["kept_bytes"]) for row in actual
    )
    return {
        (row["doc_id"], row["original"]): (
            [(span["start"], span["end"]) for span in row["removed"]],
            row["kept_bytes"],
        )
        for row in actual
    }


def test_removed_spans_match_brute_force_on_edge_cases(spark):
    passage = "".join(random.Random(0).choices("abcdefgh", k=300))
    texts = [passage, f"<{passage[:100]}>", f"<{passage[150:249]}>", passage]
    texts += ["é" * 50, "é" * 51, passage[:60], passage[60:120]]
    rows = [
        *enumerate(texts, -2),
        (5, passage[60:120]),
        *make_edge_case_rows(),
        (None, passage),
    ]
    distinct_rows = list(dict.fromkeys(rows))
    assert collect_removed_spans(spark, rows[::-1]) == dict(
        zip(
            distinct_rows,
            find_repeated_ranges([text for _, text in distinct_rows], 100),
        )
    )


@pytest.mark.parametrize("hot", [3, 10_000])
def test_no_spans_are_missed_with_hot_triggers_or_multi_batch_buckets(
    spark, monkeypatch, hot
):
    monkeypatch.setattr(repeated_spans, "_BUCKET_PHRASES", (hot, hot))
    monkeypatch.setattr(repeated_spans, "_WINDOWS_AT_ONCE", 100)
    rng = random.Random(1)
    fragments = [prose(seed, 2 + seed) for seed in range(8)] + ["z" * 45, "0", "1"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 9))) for _ in range(150)
    ] + [prose(50, 40)] * 80
    rows = list(enumerate(rng.sample(texts, len(texts))))
    assert collect_removed_spans(spark, rows, 40, 2000) == dict(
        zip(rows, find_repeated_ranges([text for _, text in rows], 40))
    )


def test_query_matches_brute_force(spark, small_data):
    rows = sorted(read_rows(small_data, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(ranges),
            sha256(kept_bytes),
        )
        for (doc_id, text), (ranges, kept_bytes) in zip(
            rows, find_repeated_ranges([text for _, text in rows], 100)
        )
    ]
    assert sorted(queries.repeated_passages(spark, small_data).collect()) == expected
