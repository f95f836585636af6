"""NumPy helpers for processing a batch of texts as one contiguous byte array."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def iter_slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is at most ``limit``."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(offsets // limit, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*slice_starts.tolist(), len(sizes)])
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``0 <= j < counts[i]``, in order, as two parallel arrays."""
    item_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        item_indices,
        np.arange(len(item_indices)) - sizes_to_offsets(counts)[item_indices],
    )


def to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Build a matrix with one range of ``data`` per row, zero-padded to ``width``."""
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)
    return windows[starts] * (
        np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    )


def extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Extract short, possibly overlapping byte ranges from ``data``."""
    width = int(lengths.max(initial=1))
    windows = np.lib.stride_tricks.sliding_window_view(np.pad(data, (0, width)), width)
    length_mask = np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    return to_binary_array(windows[starts][length_mask], sizes_to_offsets(lengths))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))
