"""Exact substring deduplication across a corpus, using prefix-free parsing to sort its suffixes.

1. Partition documents into blocks of a few megabytes, co-locating identical texts, and parse them into phrases.
2. Count the phrases' triggers across the corpus. A unique trigger cannot close a duplicate window, so its
   phrase does not need sorting. In most corpora this filters out most of the text.
3. Bucket the remaining phrases by trigger, which co-locates equal windows. If a trigger is too frequent for
   one task (a hot key), split its phrases into single windows and bucket each by its own content.
4. For each batch of buckets, combine the suffix arrays of the dictionary and the parse. Among adjacent suffixes
   with equal windows, all but the earliest are duplicates. This compares bytes; hashes are only for partitioning.
5. Shuffle the duplicate spans back to their blocks and remove them. Texts are shuffled only once, in step 1.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from pulselake.llm.arrays import (
    flatten_bytes,
    iter_slices_by_size,
    spread,
    extract_substrings,
)
from pulselake.llm.columns import get_temp_column_name, encode_utf8, with_struct_fields
from pulselake.llm.prefix_free import (
    ParseResult,
    PrefixFreeParser,
    compute_fingerprints,
)
from pulselake.session import materialize

MIN_BYTES = 100
BLOCK_BYTES = 4 * 2**20

_ROW_OVERHEAD_BYTES = 64
_NULL_ID_SENTINEL = 2**63 - 1

# Maximum number of texts whose copies are salted across blocks. This bounds the broadcast size.
_MAX_SALTED_TEXTS = 2**16

# Bounds on the phrase count above which a trigger is split, and the sort batch size.
_BUCKET_PHRASES = (256, 2**16)
_WINDOWS_AT_ONCE = 2**17

_TRIGGERS_SCHEMA = "fingerprint long, block int, n long"
_PHRASES_SCHEMA = "bucket long, doc_id long, content long, start int, block int, lead int, n_windows int, bytes binary"
_REPEATS_SCHEMA = "block int, doc_id long, content long, start int, n_windows int"
_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
_RESULT_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed": _RANGES_TYPE,
        "kept_bytes": pa.binary(),
    }
)


def remove_repeated_spans(
    documents: DataFrame, min_bytes: int = MIN_BYTES, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every byte of ``text`` covered by a substring of ``min_bytes`` bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then start offset. Substrings never cross documents and are matched
    against the original input. ``text`` is replaced by ``kept_bytes``, which is binary because a removal may
    split a multi-byte character. Also adds ``n_bytes``, ``n_removed`` and the merged ``removed`` ranges.

    Nothing is removed from null, empty or shorter texts. Null ids sort last, and different texts with the same id
    are ordered by hash. Duplicate rows count as one document and get the same result. Empty input gives empty output.
    """
    if min_bytes < 16:
        raise ValueError("min_bytes must be at least 16")
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)).alias(
            "doc_id"
        ),
        F.xxhash64(encode_utf8("text")).alias("content"),
        encode_utf8("text").alias("text"),
        F.struct("*").dropFields("text").alias("others"),
    )
    blocks, total_bytes = _partition_into_blocks(df, block_bytes, n_partitions)
    tasks = _SpanDedupTasks(
        PrefixFreeParser(min_bytes),
        int(np.clip(total_bytes / min_bytes / n_partitions / 2, *_BUCKET_PHRASES)),
    )

    # Counts are pre-aggregated per block, so even a trigger found in every document has a small window partition.
    triggers = blocks.groupBy("block").applyInArrow(
        lambda block: tasks.count_triggers(block), _TRIGGERS_SCHEMA
    )
    repeated = triggers.withColumn(
        "n", F.sum("n").over(Window.partitionBy("fingerprint"))
    ).where(F.col("n") > 1)
    phrases = blocks.groupBy("block").cogroup(repeated.groupBy("block"))
    phrases = phrases.applyInArrow(
        lambda block, counts: tasks.spell_phrases(block, counts), _PHRASES_SCHEMA
    )
    bucketed = phrases.repartition("bucket").sortWithinPartitions(
        "bucket", "doc_id", "content", "start"
    )
    duplicates = bucketed.mapInArrow(tasks.find_repeats, _REPEATS_SCHEMA)

    schema = StructType([df.schema["others"]]).add(
        "result", from_arrow_type(_RESULT_TYPE)
    )
    deduplicated = blocks.groupBy("block").cogroup(duplicates.groupBy("block"))
    deduplicated = deduplicated.applyInArrow(
        lambda block, spans: tasks.cut(block, spans), schema
    )
    temp_col = get_temp_column_name(documents, "result")
    return with_struct_fields(
        deduplicated.select("others.*", F.col("result").alias(temp_col)),
        F.col(temp_col),
    ).drop(temp_col)


def _partition_into_blocks(
    df: DataFrame, block_bytes: int, min_blocks: int
) -> tuple[DataFrame, int]:
    """Return ``df`` partitioned by ``block``, and its byte size. Copies share a block unless salted to avoid skew."""
    sizes = df.groupBy("content").agg(
        F.sum(F.octet_length("text") + _ROW_OVERHEAD_BYTES).alias("weight"),
        F.count("*").alias("copies"),
    )
    sizes = materialize(sizes)
    total_bytes = sizes.agg(F.sum("weight")).first()[0] or 0
    n_blocks = max(min_blocks, -(-total_bytes // block_bytes))
    hot_keys = sizes.where(
        (F.col("copies") > 1)
        & (F.col("weight") > total_bytes / min(2 * n_blocks, _MAX_SALTED_TEXTS))
    )
    flagged = df.join(
        F.broadcast(hot_keys.select("content", F.lit(True).alias("scattered"))),
        "content",
        "left",
    )
    block_id = F.pmod(
        F.xxhash64("content", F.when(F.col("scattered"), F.col("doc_id"))), n_blocks
    ).cast("int")
    return (
        flagged.select(block_id.alias("block"), *df.columns).repartition("block"),
        total_bytes,
    )


class _Block:
    """The rows of one block. Only the first occurrence of each distinct text (``original``) is parsed."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("content", "ascending")])
        self.doc_id, self.content = (
            self.rows["doc_id"].to_numpy(),
            self.rows["content"].to_numpy(),
        )
        texts = self.rows["text"].combine_chunks().dictionary_encode()
        self.text_of_row = texts.indices.to_numpy()
        self.original = np.unique(self.text_of_row, return_index=True)[1]
        self.data, self.bounds = flatten_bytes(texts.dictionary)
        self.number = rows["block"][0]

    def places(self, phrases: ParseResult) -> dict[str, object]:
        """Return document-relative phrase locations, which remain valid outside this block."""
        row_idx = self.original[phrases.text]
        return {
            "doc_id": self.doc_id[row_idx],
            "content": self.content[row_idx],
            "start": (phrases.first - self.bounds[phrases.text]).astype(np.int32),
            "block": pa.repeat(self.number, len(row_idx)),
            "lead": (phrases.trigger - phrases.first).astype(np.int32),
            "n_windows": (phrases.last - phrases.first + 1).astype(np.int32),
        }


@dataclass(frozen=True)
class _SpanDedupTasks:
    """Executor-side deduplication steps. Triggers with more than ``hot`` phrases are split to avoid skew."""

    parser: PrefixFreeParser
    hot: int

    def count_triggers(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        fingerprints, counts = np.unique(
            self.parser.parse(block.data, block.bounds).fingerprint, return_counts=True
        )
        return pa.table(
            {
                "fingerprint": fingerprints,
                "block": pa.repeat(block.number, len(fingerprints)),
                "n": counts,
            }
        )

    def spell_phrases(self, rows: pa.Table, repeated_triggers: pa.Table) -> pa.Table:
        """Extract the phrases with repeated triggers. Duplicates found within the block have null ``bytes``."""
        block, depth = _Block(rows), self.parser.depth
        repeated_keys = repeated_triggers["fingerprint"].to_numpy()
        hot_keys = repeated_keys[repeated_triggers["n"].to_numpy() > self.hot]
        phrases = self.parser.parse(block.data, block.bounds)
        phrases = phrases.take(np.isin(phrases.fingerprint, repeated_keys))

        def extract_bytes(subset: ParseResult) -> pa.Array:
            return extract_substrings(
                block.data, subset.first, subset.last - subset.first + depth
            ).cast(pa.binary())

        tables = []
        for offset in range(0, max(len(phrases.text), 1), _WINDOWS_AT_ONCE):
            chunk = phrases.take(slice(offset, offset + _WINDOWS_AT_ONCE))
            is_first = np.zeros(len(chunk.text), bool)
            is_first[
                np.unique(
                    extract_bytes(chunk).dictionary_encode().indices.to_numpy(),
                    return_index=True,
                )[1]
            ] = True
            is_hot = np.isin(chunk.fingerprint, hot_keys)
            for subset in (
                chunk.take(is_first & ~is_hot),
                _split_into_windows(chunk.take(is_first & is_hot), block.data, depth),
            ):
                tables.append(
                    pa.table(
                        {
                            "bucket": subset.fingerprint,
                            **block.places(subset),
                            "bytes": extract_bytes(subset),
                        }
                    )
                )
            duplicates = _merge_adjacent_phrases(chunk.take(~is_first))
            locations = block.places(duplicates)
            salted_keys = locations["content"] ^ locations["doc_id"] ^ duplicates.first
            tables.append(
                pa.table(
                    {
                        "bucket": salted_keys,
                        **locations,
                        "bytes": pa.nulls(len(salted_keys), pa.binary()),
                    }
                )
            )
        return pa.concat_tables(tables)

    def find_repeats(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield runs of duplicate windows from phrases sorted by bucket, then corpus position.

        When a bucket spans chunks, only its first occurrences are carried over.
        """
        carryover = []
        for batch in batches:
            known_duplicates = batch.filter(batch["bytes"].is_null())
            yield _repeats(
                known_duplicates,
                known_duplicates["start"],
                known_duplicates["n_windows"],
            )
            candidates = batch.filter(batch["bytes"].is_valid())
            for chunk in iter_slices_by_size(
                candidates["lead"].to_numpy() + 1, _WINDOWS_AT_ONCE
            ):
                phrases = pa.concat_batches([*carryover, candidates[chunk]])
                duplicates, has_first_occurrence = self._sort(phrases)
                yield duplicates
                bucket = phrases["bucket"].to_numpy()
                carryover = [
                    phrases.filter(has_first_occurrence & (bucket == bucket[-1]))
                ]

    def _sort(self, phrases: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        """Return the runs of duplicate windows and a mask of the phrases that contain a window's first occurrence."""
        phrase_idx, offset, equals_previous = self.parser.sorted_windows(
            phrases["bytes"], phrases["lead"].to_numpy()
        )
        earliest = np.minimum.reduceat(phrase_idx, np.flatnonzero(~equals_previous))
        is_duplicate = phrase_idx != earliest[np.cumsum(~equals_previous) - 1]
        positions = np.sort(
            phrase_idx[is_duplicate] * self.parser.depth + offset[is_duplicate]
        )
        run_starts = np.flatnonzero(np.diff(positions, prepend=-2) > 1)
        row_idx, run_offset = np.divmod(positions[run_starts], self.parser.depth)
        sources = phrases.drop_columns("bytes").take(row_idx)
        runs = _repeats(
            sources,
            sources["start"].to_numpy() + run_offset,
            np.diff(run_starts, append=len(positions)),
        )
        return runs, np.bincount(earliest, minlength=len(phrases)) > 0

    def cut(self, rows: pa.Table, duplicates: pa.Table) -> pa.Table:
        block, depth = _Block(rows), self.parser.depth
        spans_by_doc = defaultdict(list)
        runs = duplicates.drop_columns("block").sort_by("start")
        for doc_id, content_hash, start, n_windows in zip(*runs.to_pydict().values()):
            spans, end = (
                spans_by_doc[doc_id, content_hash],
                start + n_windows - 1 + depth,
            )
            if spans and start <= spans[-1][1]:
                spans[-1] = spans[-1][0], max(spans[-1][1], end)
            else:
                spans.append((start, end))

        results = []
        copy_mask = block.doc_id != block.doc_id[block.original[block.text_of_row]]
        for text, *doc_key, is_copy in zip(
            block.rows["text"].to_pylist(), block.doc_id, block.content, copy_mask
        ):
            removed = (
                [(0, len(text))]
                if is_copy and len(text) >= depth
                else spans_by_doc.get(tuple(doc_key), [])
            )
            bounds = [0, *chain.from_iterable(removed), len(text)]
            kept_bytes = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            results.append(
                (len(text), len(text) - len(kept_bytes), removed, kept_bytes)
            )
        return pa.table(
            {"others": block.rows["others"], "result": pa.array(results, _RESULT_TYPE)}
        )


def _split_into_windows(
    phrases: ParseResult, data: np.ndarray, depth: int
) -> ParseResult:
    """Split phrases into single-window phrases, each fingerprinted over the full window."""
    phrase_idx, offset = spread(phrases.last - phrases.first + 1)
    start = phrases.first[phrase_idx] + offset
    return phrases.take(phrase_idx)._replace(
        first=start, last=start, fingerprint=compute_fingerprints(data, start, depth)
    )


def _merge_adjacent_phrases(phrases: ParseResult) -> ParseResult:
    """Merge each run of consecutive phrases into a single phrase."""
    is_run_start = phrases.first != np.roll(phrases.last, 1) + 1
    return phrases.take(is_run_start)._replace(
        last=phrases.last[np.roll(is_run_start, -1)]
    )


def _repeats(
    phrases: pa.RecordBatch,
    start: np.ndarray | pa.Array,
    n_windows: np.ndarray | pa.Array,
) -> pa.RecordBatch:
    run_cols = {
        "start": pa.array(start, pa.int32()),
        "n_windows": pa.array(n_windows, pa.int32()),
    }
    return pa.record_batch(
        {name: phrases[name] for name in ("block", "doc_id", "content")} | run_cols
    )
