from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from pulselake.llm import queries
from pulselake.llm.piece_lattice import Vocabulary
from pulselake.llm.tokenization import decode, encode
from tests.llm.corpora import (
    collect_and_check_passthrough,
    documents,
    make_edge_case_rows,
    prose,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(queries.default_piece_model())


@pytest.mark.parametrize(
    ("text", "alpha"), [(" the cat", 0.2), (" über", 0.0), ("   x;\r", 0.5)]
)
def test_segmentations_are_sampled_in_proportion_to_weight(vocabulary, text, alpha):
    piece_to_id = {
        piece: piece_id
        for piece_id, piece in enumerate(vocabulary.spellings.to_pylist())
    }

    def enumerate_paths(suffix: str) -> Iterator[tuple[int, ...]]:
        if not suffix:
            yield ()
        for length in range(1, len(suffix) + 1):
            if piece_id := piece_to_id.get(suffix[:length].encode()):
                yield from (
                    (piece_id, *tail) for tail in enumerate_paths(suffix[length:])
                )

    weights = {
        path: np.exp(alpha * vocabulary.log_probabilities[list(path)].sum())
        for path in enumerate_paths(text)
    }
    seeds = np.random.default_rng(0).integers(2**63, size=40_000)
    sample_counts = Counter(
        map(
            tuple,
            vocabulary.sample(
                pa.array([text.encode()] * len(seeds)), seeds, alpha
            ).to_pylist(),
        )
    )
    assert len(sample_counts) > 3 and sample_counts.keys() <= weights.keys()
    for path, weight in weights.items():
        assert sample_counts[path] / len(seeds) == pytest.approx(
            weight / sum(weights.values()), abs=0.01
        )


@settings(deadline=None)
@given(
    st.lists(st.one_of(st.text().map(str.encode), st.binary()), min_size=1, max_size=4)
)
def test_arbitrary_bytes_round_trip_and_sampling_is_batch_independent(
    vocabulary, texts
):
    seeds = np.arange(len(texts))
    token_ids = vocabulary.sample(pa.array(texts), seeds, 0.3)
    assert vocabulary.spell(token_ids).to_pylist() == texts
    assert vocabulary.sample(pa.array(texts[-1:]), seeds[-1:], 0.3)[0] == token_ids[-1]


def test_decode_matches_sentencepiece_on_edge_cases(spark):
    model_path = queries.default_piece_model()
    rows = [
        (1, "  two  spaces "),
        (2, "<s> <0x41> </s>"),
        (3, "梦の🙂\r\n"),
        *make_edge_case_rows(),
    ]
    encoded_df = encode(
        documents(spark, rows, "n_tokens"), model_path
    ).withColumnRenamed("text", "original")
    actual = collect_and_check_passthrough(decode(encoded_df, model_path))
    processor = SentencePieceProcessor(model_file=model_path)
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row["text"] == processor.decode(row["token_ids"]) == (row["original"] or "")
        )
        assert row["round_trip"] and row["n_tokens"] == len(row["token_ids"])


def test_sampling_is_determined_by_key_and_seed(spark):
    corpus_df = documents(spark, [(doc_id, prose(0, 100)) for doc_id in range(6)])

    def sample_token_ids(df, seed):
        encoded_rows = collect_and_check_passthrough(
            encode(df, queries.default_piece_model(), seed=seed)
        )
        return {row["doc_id"]: tuple(row["token_ids"]) for row in encoded_rows}

    baseline = sample_token_ids(corpus_df, 0)
    assert sample_token_ids(corpus_df.repartition(3), 0) == baseline
    assert len({*baseline.values(), *sample_token_ids(corpus_df, 1).values()}) == 12
