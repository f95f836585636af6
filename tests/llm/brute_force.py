"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def tokenize_lowercase(text: str | None, pattern: str) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def index_words(text: str | None) -> list[str]:
    return tokenize_lowercase(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def find_benchmark_matches(
    texts: Sequence[str | None], items: Sequence[tuple]
) -> list[tuple[int, int, list[int]]]:
    """Return each text's word count, number of words covered by benchmark 13-grams, and matching item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := index_words(text):
            for start in range(max(len(words) - 12, 1)):
                ngram_index[tuple(words[start : start + 13])].add(item_id)
    results = []
    lengths = {len(ngram) for ngram in ngram_index}
    for words in map(index_words, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def shingles(text: str | None) -> frozenset[tuple]:
    words = tokenize_lowercase(text, r"[^\x20\x09-\x0D]+")
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def find_near_duplicate_components(
    rows: Sequence[tuple], threshold_pct: int
) -> dict[int, int]:
    """Map each document ID to the smallest ID in its connected component, using all-pairs Jaccard similarity."""
    labels = {doc_id: doc_id for doc_id, _ in rows if doc_id is not None}
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            left
            and right
            and 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if (
                100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
                and labels[left_id] != labels[right_id]
            ):
                min_label, max_label = sorted((labels[left_id], labels[right_id]))
                labels = {
                    doc_id: min_label if label == max_label else label
                    for doc_id, label in labels.items()
                }
    return labels


def find_repeated_ranges(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return each text's byte ranges covered by previously seen ``length``-byte substrings, and the remaining bytes."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                deduplicated,
            )
        )
    return results
