"""Prefix-free parsing, and suffix sorting of a corpus based on it.

Follows Boucher et al., "Prefix-Free Parsing for Building Big BWTs" (2019). Trigger strings, selected by a
rolling hash, split a text into phrases that each end with a trigger. Because no phrase has an internal
trigger, no phrase suffix is a proper prefix of another. Corpus suffixes can therefore be sorted first by
phrase suffix, using the suffix array of the dictionary of distinct phrases (computed once for all
occurrences), and then by the text after the phrase, using the suffix array of the parse.

Only the first ``depth`` bytes of a suffix, called its window, are compared. A trigger is a string whose
minimum rolling hash is its first or last (a closed syncmer: Edgar, 2021). Unlike the ``hash % p == 0`` rule,
this guarantees that every window contains a complete trigger, so equal windows have equal closing triggers.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pulselake.llm.arrays import (
    GOLDEN_GAMMA,
    flatten_bytes,
    to_padded_matrix,
    mix64,
    spread,
)

_HASHED_BYTES = 8
_BATCH_BYTES = 2**17


class ParseResult(NamedTuple):
    """Per-phrase arrays: text index, offsets of the first window, last window and trigger, and trigger fingerprint."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    trigger: np.ndarray
    fingerprint: np.ndarray

    def take(self, indexer: np.ndarray | slice) -> ParseResult:
        return ParseResult(*(column[indexer] for column in self))


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser for sorting suffixes exactly by their first ``depth`` bytes."""

    depth: int

    @property
    def _hashes_per_trigger(self) -> int:
        """The largest count for which a window's minimum hash always starts or ends a trigger within that window."""
        return (self.depth - _HASHED_BYTES + 3) // 2

    @property
    def trigger_bytes(self) -> int:
        return self._hashes_per_trigger + _HASHED_BYTES - 1

    def parse(self, data: np.ndarray, bounds: np.ndarray) -> ParseResult:
        """Split the texts in ``data`` into phrases. Every complete window starts in exactly one phrase."""
        batch_offsets = range(0, max(len(data), 1), _BATCH_BYTES)
        trigger = np.concatenate(
            [
                pos
                + self._triggers(
                    data[pos : pos + _BATCH_BYTES + self.trigger_bytes - 1]
                )
                for pos in batch_offsets
            ]
        )
        text_idx = np.searchsorted(bounds, trigger, side="right") - 1
        first = np.maximum(np.concatenate([[0], trigger + 1])[:-1], bounds[text_idx])
        last = np.minimum(trigger, bounds[text_idx + 1] - self.depth)
        text_idx, first, last, trigger = (
            column[first <= last] for column in (text_idx, first, last, trigger)
        )
        return ParseResult(
            text_idx,
            first,
            last,
            trigger,
            compute_fingerprints(data, trigger, self.trigger_bytes),
        )

    def _triggers(self, data: np.ndarray) -> np.ndarray:
        if len(data) < self.trigger_bytes:
            return np.empty(0, np.int64)
        hashes = (_view_as_rolling_uint64(data) * GOLDEN_GAMMA >> np.uint64(32)).astype(
            np.uint32
        )
        minima, width = hashes, 1
        while step := min(width, self._hashes_per_trigger - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        return np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[width - 1 :])
        )

    def sorted_windows(
        self, phrases: pa.Array, lead: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's phrase index, offset and whether it equals the previous window, in suffix order.

        Each phrase holds the bytes up to the end of its last window. ``lead`` is the offset of its trigger.
        """
        data, bounds = flatten_bytes(phrases)
        start, length = bounds[:-1], np.diff(bounds)
        phrase_idx, offset = spread(length - self.depth + 1)
        suffix_rank = self._dictionary_ranks(data, start, lead, phrase_idx, offset)
        parse_rank, lcp = self._parse_ranks(data, start + lead, length - lead)

        order = np.argsort(suffix_rank * len(start) + parse_rank[phrase_idx])
        phrase_idx = phrase_idx[order]
        offset = offset[order]
        suffix_rank = suffix_rank[order]
        ties = np.flatnonzero(suffix_rank[1:] == suffix_rank[:-1]) + 1
        lcp_from_trigger = _range_minima(
            lcp, parse_rank[phrase_idx[ties - 1]], parse_rank[phrase_idx[ties]]
        )
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[ties] = (
            lead[phrase_idx[ties]] - offset[ties] + lcp_from_trigger >= self.depth
        )
        return phrase_idx, offset, is_duplicate

    def _dictionary_ranks(
        self,
        data: np.ndarray,
        start: np.ndarray,
        lead: np.ndarray,
        phrase_idx: np.ndarray,
        offset: np.ndarray,
    ) -> np.ndarray:
        """Rank the suffix at each ``phrase_idx`` and ``offset`` among all suffixes of the distinct phrases."""
        length = lead + self.trigger_bytes
        phrase_bytes = self._strings(to_padded_matrix(data, start, length, self.depth))
        _, dictionary, phrase_to_entry = np.unique(
            phrase_bytes, return_index=True, return_inverse=True
        )
        entry, shift = spread(lead[dictionary] + 1)
        source = dictionary[entry]
        suffixes = self._strings(
            to_padded_matrix(
                data, start[source] + shift, length[source] - shift, self.depth
            )
        )
        ranks = np.unique(suffixes, return_inverse=True)[1]
        return ranks[np.flatnonzero(shift == 0)[phrase_to_entry[phrase_idx]] + offset]

    def _parse_ranks(
        self, data: np.ndarray, start: np.ndarray, length: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix rank at each phrase boundary and the longest common prefix (LCP) of adjacent ranks."""
        suffixes = to_padded_matrix(data, start, length, self.depth)
        by_length = np.argsort(length, kind="stable")
        order = by_length[np.argsort(self._strings(suffixes)[by_length], kind="stable")]
        mismatches = suffixes[order[1:]] != suffixes[order[:-1]]
        lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), self.depth)
        return np.argsort(order), np.minimum(
            lcp, np.minimum(length[order[1:]], length[order[:-1]])
        )

    def _strings(self, matrix: np.ndarray) -> np.ndarray:
        return matrix.view(f"V{self.depth}").ravel()


def compute_fingerprints(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute a signed 64-bit hash of the ``length`` bytes (at least 8) at each offset in ``starts``."""
    words = _view_as_rolling_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (
        *range(0, length - _HASHED_BYTES, _HASHED_BYTES),
        length - _HASHED_BYTES,
    ):
        hashes = mix64(hashes ^ words[starts + offset])
    return hashes.view(np.int64)


def _view_as_rolling_uint64(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the 8 bytes at each offset as a uint64 (a base-256 rolling polynomial)."""
    return np.ndarray(max(len(data) - _HASHED_BYTES + 1, 0), "<u8", data, strides=(1,))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute ``min(values[start:end])`` for non-empty ranges by doubling the width of a rolling minimum."""
    minima = np.empty(len(starts), values.dtype)
    pending = np.arange(len(starts))
    width = 1
    while len(pending):
        is_covered = ends[pending] - starts[pending] <= 2 * width
        ready = pending[is_covered]
        pending = pending[~is_covered]
        minima[ready] = np.minimum(values[starts[ready]], values[ends[ready] - width])
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
