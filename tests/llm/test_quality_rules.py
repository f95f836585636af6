import re
from collections import Counter

import numpy as np
import pytest

from pulselake.llm import queries
from pulselake.llm.quality_rules import fit_prior, evaluate_rules, with_quality_metrics
from pulselake.operators import skew
from tests.llm.corpora import (
    collect_and_check_passthrough,
    make_df,
    make_edge_case_rows,
    prose,
    read_rows,
)

SCHEMA_WITH_SOURCE = "doc_id bigint, text string, source string"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = list(filter(word_pattern.search, (text or "").split("\n")))
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    texts = [
        "a " * 9,
        "a\n \na\n \na \n#|",
        prose(1, 19),
        prose(1, 20),
        prose(1, 30).replace(" ", " | "),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = collect_and_check_passthrough(
        evaluate_rules(
            with_quality_metrics(
                make_df(
                    spark,
                    [(*row, None) for row in rows],
                    SCHEMA_WITH_SOURCE,
                    "kept",
                    "n_words",
                    "host",
                )
            )
        )
    )
    assert len(actual) == len(rows)
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == counted(row["text"])
        and row["host_rate"] is None
        for row in actual
    )
    assert [
        row["doc_id"] for row in actual if row["kept"] and row["doc_id"] in range(5)
    ] == [3]


@pytest.mark.parametrize("broadcast_limit", [skew.BROADCAST_LIMIT_BYTES, -1])
def test_host_is_rejected_only_with_sufficient_evidence(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(skew, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    host_counts = {f"usual{i}": (1 + i % 3, 18) for i in range(20)} | {
        "spam": (400, 200),
        "unlucky": (2, 1),
    }
    rows = [
        (0, text, host)
        for host, (n_failed, n_passed) in host_counts.items()
        for text in ["too short"] * n_failed + [prose(1, 30)] * n_passed
    ]
    actual = collect_and_check_passthrough(
        evaluate_rules(
            with_quality_metrics(
                make_df(spark, [*rows, (0, prose(1, 30), None)], SCHEMA_WITH_SOURCE)
            )
        )
    )
    assert len(actual) == len(rows) + 1
    kept_counts = Counter(row["source"] for row in actual if row["kept"])
    assert kept_counts == {
        host: n_passed for host, (_, n_passed) in host_counts.items() if host != "spam"
    } | {None: 1}


def test_fitted_prior_recovers_true_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 5000)
    counts = list(
        zip(sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist())
    )
    prior = fit_prior(make_df(spark, counts, "n_rows bigint, n_failed bigint"))
    assert (prior.mean, prior.weight) == pytest.approx((0.2, 10), rel=0.15)


def test_query_matches_brute_force(spark, small_data):
    actual = queries.quality_verdicts(spark, small_data).collect()
    expected = {
        doc_id: counted(text)
        for doc_id, text in read_rows(small_data, "documents", "doc_id", "text")
    }
    assert {
        row.doc_id: tuple(row[name] for name in COUNT_COLUMNS) for row in actual
    } == expected
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_rows(small_data, "labels", "doc_id", "quality")
        if quality
    }
    assert all(
        row.kept != row.base_failed
        for row in actual
        if row.base_failed or row.doc_id in high_quality_ids
    )
