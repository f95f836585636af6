"""Encode text as sampled SentencePiece token ids and decode it losslessly.

Subword regularization (training on multiple segmentations) makes a model more robust to rare spellings. Sampling
is seeded by each row's key, so it is deterministic regardless of partitioning and task retries. Change ``seed``
to draw a new sample for each epoch. Encoding and decoding each take a single pass with no shuffle.
"""

from __future__ import annotations

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.columns import apply_batch_udf, encode_utf8, with_struct_fields
from pulselake.llm.piece_lattice import Vocabulary

ALPHA = 0.5

_ENCODED_SCHEMA = "token_ids array<int>, n_tokens long, round_trip boolean"


def encode(
    documents: DataFrame,
    model_path: str,
    key_col: str = "doc_id",
    seed: int = 0,
    alpha: float = ALPHA,
) -> DataFrame:
    """Tokenize the full ``text``, adding ``token_ids``, ``n_tokens`` and ``round_trip`` (whether decoding restores it).

    With ``alpha`` 0, segmentations are sampled uniformly; larger values favor the most likely one. As in
    SentencePiece, a space is prepended to the text. Out-of-vocabulary characters use byte fallback, and
    control token names are treated as plain text. ``model_path`` is read only on the driver.

    Null or empty text produces no ids. Rows with equal or null keys share a seed, so duplicate rows get
    identical ids. Empty input produces empty output.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    encode_fn = partial(_encode_batch, Vocabulary.load(model_path), alpha)
    seeds = F.xxhash64(F.lit(seed).cast("long"), key_col)
    return with_struct_fields(
        documents,
        apply_batch_udf(encode_fn, _ENCODED_SCHEMA, encode_utf8("text"), seeds),
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``token_ids`` into ``text``. Null or empty arrays produce an empty string; unknown ids raise an error."""
    decode_fn = partial(_decode_batch, Vocabulary.load(model_path))
    ids = F.coalesce("token_ids", F.array().cast("array<int>"))
    return encoded.withColumn(
        "text", apply_batch_udf(decode_fn, "binary", ids).cast("string")
    )


def _encode_batch(
    vocabulary: Vocabulary, alpha: float, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    prefixed = pc.if_else(
        pc.equal(pc.binary_length(texts), 0),
        texts,
        pc.binary_replace_slice(texts, 0, 0, b" "),
    )
    ids = vocabulary.sample(prefixed, seeds.to_numpy(), alpha)
    round_trip = pc.equal(_decode_batch(vocabulary, ids), texts.cast(pa.large_binary()))
    return pa.StructArray.from_arrays(
        [ids, ids.value_lengths(), round_trip], ["token_ids", "n_tokens", "round_trip"]
    )


def _decode_batch(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    prefixed = vocabulary.spell(ids)
    return pc.if_else(
        pc.starts_with(prefixed, " "),
        pc.binary_replace_slice(prefixed, 0, 1, b""),
        prefixed,
    )
