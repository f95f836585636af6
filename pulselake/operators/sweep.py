"""Executor-side sweep line used by :func:`pulselake.operators.spans.resolve_overlaps` for nested spans.

Window functions cannot find the span that resumes when a later one ends. Spark partitions and sorts the
spans, and this module resolves whole batches of groups with vectorized array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pulselake.session import register_pickle_by_value

register_pickle_by_value(__name__)


def sweep(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row index, start and end of each segment no later span covers. Input must be sorted by group and start."""
    times, ranks = np.unique(np.concatenate([starts, ends]), return_inverse=True)
    start_keys, end_keys = np.split(np.tile(group_ids, 2) * len(times) + ranks, 2)
    boundaries = np.union1d(start_keys, end_keys)

    # Sparse table for range-maximum queries: level k holds the maximum end over the 2**k rows ending at each row.
    max_ends = [end_keys]
    while (step := 2 ** (len(max_ends) - 1)) < len(end_keys):
        max_ends.append(
            np.maximum(max_ends[-1], np.pad(max_ends[-1][:-step], (step, 0)))
        )
    row_idx = np.searchsorted(start_keys, boundaries, side="right") - 1
    for level in reversed(range(len(max_ends))):
        row_idx -= 2**level * (max_ends[level][np.maximum(row_idx, 0)] <= boundaries)
    covered = np.flatnonzero(row_idx >= 0)
    return (
        row_idx[covered],
        times[boundaries[covered] % len(times)],
        times[boundaries[covered + 1] % len(times)],
    )


def sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply :func:`sweep` to one partition, buffering each batch's last group since it may continue in the next."""
    pending = []
    for batch in batches:
        spans = pa.concat_batches([*pending, batch])
        last_group_start = int(_assign_group_ids(spans).argmax())
        yield _sweep_spans(spans[:last_group_start])
        pending = [spans[last_group_start:]]
    yield from map(_sweep_spans, pending)


def _assign_group_ids(spans: pa.RecordBatch) -> np.ndarray:
    subject_ids = spans["subject_id"].to_numpy()
    groups = spans["group"].to_numpy()
    return np.cumsum(
        (subject_ids != np.roll(subject_ids, 1)) | (groups != np.roll(groups, 1))
    )


def _sweep_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    row_idx, starts, ends = sweep(
        _assign_group_ids(spans), spans["begins"].to_numpy(), spans["ends"].to_numpy()
    )
    source_spans = spans.take(row_idx)
    return pa.record_batch(
        dict(zip(source_spans.column_names, source_spans.columns))
        | {"begins": starts, "ends": ends}
    )
