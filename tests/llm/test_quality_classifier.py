import zlib

import pytest

from pulselake.llm import queries
from pulselake.llm.quality_classifier import fit, score, with_features
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_df,
    make_edge_case_rows,
    prose,
    read_rows,
)


def test_learns_to_detect_low_quality_text_without_negative_labels(spark):
    corruptions = (
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper().replace(" ", "!! "),
    )
    rows = [(doc_id, prose(doc_id, 80)) for doc_id in range(300)]
    rows += [
        (doc_id, corruptions[doc_id % 2](prose(doc_id, 80)))
        for doc_id in range(300, 500)
    ] + make_edge_case_rows()
    trusted_df = make_df(
        spark,
        [(doc_id,) for doc_id in (*range(0, 300, 3), 0, None, -1)],
        "doc_id bigint",
    )
    features_df = with_features(
        documents(spark, rows, "score", "features", "trusted", "x")
    )
    model = fit(features_df, trusted_df)
    actual = collect_and_check_passthrough(score(features_df, model))
    assert model.prior == pytest.approx(0.6, abs=0.05) and len(actual) == len(rows)
    assert (
        sum(
            row["predicted"] == (row["doc_id"] < 300)
            for row in actual
            if row["doc_id"] in range(500)
        )
        >= 495
    )
    assert all(0 <= row["score"] <= bool((row["text"] or "").strip()) for row in actual)


def test_score_defaults_to_one_half_without_trusted_text(spark):
    features_df = with_features(documents(spark, [(1, "some words"), (2, None)]))
    actual = collect_and_check_passthrough(
        score(features_df, fit(features_df, make_df(spark, [(2,)], "doc_id bigint")))
    )
    assert {row["doc_id"]: row["score"] for row in actual} == {1: 0.5, 2: 0.0}


def test_query_is_accurate_on_held_out_labels(spark, small_data):
    labels = dict(read_rows(small_data, "labels", "doc_id", "quality"))
    scored_rows = queries.quality_scores(spark, small_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0
