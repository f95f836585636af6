import random
import re

import numpy as np
import pyarrow as pa

from pulselake.llm import near_duplicates, queries
from pulselake.llm.minhash import SimilarityConfig
from pulselake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from pulselake.session import setting
from tests.llm.brute_force import find_near_duplicate_components, shingles
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    prose,
    read_rows,
)


def make_numbered_words(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_bayesian_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    similarity = SimilarityConfig(85)

    def count_retained_pairs(shared_shingles: int) -> int:
        texts = [
            make_numbered_words(f"p{pair}w", 0, size + 4)
            for pair in range(300)
            for size in (100, shared_shingles)
        ]
        signatures = similarity.as_matrix(
            pa.array([similarity.sketch(text.encode())[1] for text in texts])
        )
        return len(similarity.survivors(signatures, np.arange(600).reshape(-1, 2)))

    assert (count_retained_pairs(85), count_retained_pairs(50)) == (300, 0)


def test_pruning_bounds_follow_the_beta_posterior():
    similarity = SimilarityConfig(80, miss_probability=0.01)
    grid = np.linspace(0, 1, 200_001)
    for n_compared, min_matches in similarity.least_matches.items():
        densities = (
            grid**matches * (1 - grid) ** (n_compared - matches)
            for matches in (min_matches - 1, min_matches)
        )
        dropped_posterior, kept_posterior = (
            density[grid >= 0.8].sum() / density.sum() for density in densities
        )
        assert (
            dropped_posterior < 0.01 / len(similarity.least_matches) <= kept_posterior
        )


def test_groups_match_brute_force_on_edge_cases_and_at_threshold(spark):
    chained_texts = [
        make_numbered_words("c", shift, shift + 104) for shift in (14, 0, 7, 21)
    ]
    boundary_texts = [
        make_numbered_words("a", 0, 104),
        make_numbered_words("a", 0, 89),
        make_numbered_words("b", 0, 104),
        make_numbered_words("b", 0, 88),
    ]
    short_texts = ["Two Words", "two\n\twords ", "two words more", "É", "é", "", ""]
    rows = [
        *enumerate(chained_texts + boundary_texts + short_texts),
        (6, None),
        (7, " "),
        *make_edge_case_rows(),
    ]
    actual = collect_and_check_passthrough(
        group_near_duplicates(
            documents(spark, rows, "kept", "text_key"), SimilarityConfig(85)
        )
    )
    expected = find_near_duplicate_components(rows, 85)
    assert [expected[doc_id] for doc_id in range(15)] == [
        0,
        0,
        0,
        0,
        4,
        4,
        6,
        7,
        8,
        8,
        10,
        11,
        12,
        13,
        14,
    ]
    assert len(actual) == len(rows)
    for row in actual:
        component_id = expected.get(row["doc_id"])
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (
            len(shingles(row["text"])),
            component_id,
            component_id == row["doc_id"],
        )


def test_no_edges_are_lost_when_neighbourhoods_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FIRST_TILE_WEIGHT", 1)
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", 16)
    base_text = prose(1, 120)
    texts = [apply_random_edits(base_text, seed, 1 + seed % 3) for seed in range(150)]
    texts += [f"{text} tail" for text in texts[::5]] + [texts[0]] * 50
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    expected = find_near_duplicate_components(rows, 85)
    actual = collect_and_check_passthrough(
        group_near_duplicates(documents(spark, rows), SimilarityConfig(85))
    )
    assert {row["doc_id"]: row["component_id"] for row in actual} == expected
    assert 10 < len(set(expected.values())) < 140


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose(1, 200)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, None),
        (8, None),
        (None, "own"),
    ]
    deduplicated = collect_and_check_passthrough(
        drop_near_duplicates(documents(spark, rows, "kept"))
    )
    assert sorted(str(row["doc_id"]) for row in deduplicated) == ["3", "7", "8", "None"]
    assert {row["kept"] for row in deduplicated} == {"mine"}


def test_group_join_does_not_shuffle_unselected_text_column(spark, capsys):
    grouped_df = group_near_duplicates(documents(spark, [(1, "one"), (2, "two")]))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        grouped_df.select("doc_id", "component_id").explain("formatted")
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )


def test_query_matches_brute_force(spark, small_data):
    expected = find_near_duplicate_components(
        read_rows(small_data, "documents", "doc_id", "text"), 85
    )
    assert {
        row.doc_id: row.component_id
        for row in queries.near_duplicate_groups(spark, small_data).collect()
    } == expected
