"""Estimate password strength as the number of guesses needed by an attacker who knows common patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Each substring that matches
a dictionary word, date, repeat or keyboard walk has a cost in bits, and the rest is scored as brute force.
Dynamic programming finds the minimum-cost segmentation. Runtime is linear in the length of the value.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain
from math import inf, log2
from typing import NamedTuple

# Words common in passwords and placeholders, most likely first.
COMMON_WORDS = """
    password admin test secret example change your token key api user pass root default here none null
    true false login welcome master hello letmein love you dummy sample placeholder redacted insert enter
    replace value string name access private public demo guest temp local dev prod server database the
    this not real fake new old super foo bar baz todo hunter dragon monkey shadow sunshine princess football
    baseball soccer summer winter spring autumn flower freedom whatever trust star wars batman superman
    computer internet money orange purple silver tiger cookie cheese coffee correct horse battery staple
""".split()

# US keyboard rows as (unshifted keys, shifted keys, horizontal offset in key widths).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 2.0),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.5),
)
_ALPHABET_ROWS = ((string.ascii_lowercase, string.ascii_uppercase, 0.0),)

# Normalize uppercase letters and leetspeak substitutions to lowercase letters.
_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "013457@$!", string.ascii_lowercase + "oieastasi"
)

_YEAR = r"(?:19|20)\d\d"
_MONTH = r"(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))"), log2(200))] + [
    (re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"), log2(366 * num_years))
    for year, num_years in ((_YEAR, 200), (r"\d\d", 100))
    for first, second, third in (
        (year, _MONTH, _DAY),
        (_DAY, _MONTH, year),
        (_MONTH, _DAY, year),
    )
]

_CHARACTER_CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_NUM_SPECIAL_CHARACTERS = 33
_MAX_REPEAT_UNIT_LENGTH = 24
_MIN_PATTERN_LENGTH = 3

# Per-segment penalty: the attacker must also guess which of the five kinds each segment is.
SEGMENT_BITS = log2(5)


class Segment(NamedTuple):
    kind: str
    start: int
    end: int
    bits: float


class GuessModel:
    """Password strength estimator that uses ``words`` as a ranked dictionary, most likely first."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS) -> None:
        self._ranks: dict[str, int] = {}
        for rank, word in enumerate(words, start=1):
            self._ranks.setdefault(word.translate(_LEET_TRANSLATION), rank)
        self._word_lengths = sorted({len(word) for word in self._ranks if word})
        self._layouts = [
            _build_key_positions(_KEYBOARD_ROWS),
            _build_key_positions(_ALPHABET_ROWS),
        ]

    def bits(self, value: str) -> float:
        """Return log2 of the estimated number of guesses for ``value``, or 0 if it is empty."""
        return sum(
            (segment.bits + SEGMENT_BITS for segment in self.segments(value)), 0.0
        )

    def segments(self, value: str) -> list[Segment]:
        """Return the minimum-cost segmentation of ``value`` into pattern matches and brute-force spans."""
        patterns_by_end = defaultdict(list)
        for pattern in self.patterns(value):
            patterns_by_end[pattern.end].append(pattern)
        bits_per_char = brute_force_bits(value)
        cost, backpointers = [0.0], [None]
        span_start, span_cost = 0, inf
        for end in range(1, len(value) + 1):
            if cost[end - 1] < span_cost:
                span_start, span_cost = end - 1, cost[end - 1]
            span_cost += bits_per_char
            span = Segment(
                "brute_force", span_start, end, (end - span_start) * bits_per_char
            )
            best = min(
                [*patterns_by_end.pop(end, ()), span],
                key=lambda segment: cost[segment.start] + segment.bits,
            )
            cost.append(cost[best.start] + best.bits + SEGMENT_BITS)
            backpointers.append(best)
        segmentation, end = [], len(value)
        while end:
            segmentation.append(backpointers[end])
            end = backpointers[end].start
        return segmentation[::-1]

    def patterns(self, value: str) -> Iterator[Segment]:
        """Find all dictionary words, dates, repeats and keyboard walks in ``value``. Matches may overlap."""
        walks = (_match_keyboard_walks(value, layout) for layout in self._layouts)
        return chain(
            self._words(value), _match_dates(value), self._repeats(value), *walks
        )

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_LEET_TRANSLATION)
        for length in self._word_lengths:
            for start in range(len(value) - length + 1):
                word = normalized[start : start + length]
                original = value[start : start + length]
                if rank := self._ranks.get(word):
                    variation_bits = (
                        1
                        if original == word.upper()
                        else sum(map(str.__ne__, word, original))
                    )
                    yield Segment(
                        "word", start, start + length, log2(rank) + variation_bits
                    )

    def _repeats(self, value: str) -> Iterator[Segment]:
        for period in range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(value) // 2) + 1):
            for match in re.finditer(rf"(?s)(.{{{period}}})\1++", value):
                unit = match[1]
                repeat_count = len(match[0]) // period
                is_primitive = (unit + unit).find(unit, 1) == period
                if is_primitive and len(match[0]) >= _MIN_PATTERN_LENGTH:
                    yield Segment(
                        "repeat",
                        *match.span(),
                        self.bits(unit) - SEGMENT_BITS + log2(repeat_count),
                    )


def brute_force_bits(value: str) -> float:
    """Return the brute-force cost in bits per character, based on the character classes in ``value``."""
    chars = set(value)
    charset_size = sum(
        len(char_class)
        for char_class in _CHARACTER_CLASSES
        if not chars.isdisjoint(char_class)
    )
    return log2(
        charset_size
        + (_NUM_SPECIAL_CHARACTERS if chars.difference(*_CHARACTER_CLASSES) else 0)
        or 1
    )


def _match_dates(value: str) -> Iterator[Segment]:
    for pattern, bits in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield Segment(
                "date", *match.span(1), bits if match[1].isdigit() else bits + 2
            )


def _build_key_positions(
    rows: Sequence[tuple[str, str, float]],
) -> dict[str, tuple[int, float, bool]]:
    return {
        key: (row, offset + column, keys is shifted)
        for row, (unshifted, shifted, offset) in enumerate(rows)
        for keys in (unshifted, shifted)
        for column, key in enumerate(keys)
    }


def _match_keyboard_walks(
    value: str, key_positions: dict[str, tuple[int, float, bool]]
) -> Iterator[Segment]:
    """Yield sequences of adjacent keys, scored by starting key, length, direction changes and shift changes."""
    start, direction, variation_bits = 0, None, 0.0
    for i in range(1, len(value)):
        prev_pos = key_positions.get(value[i - 1])
        curr_pos = key_positions.get(value[i])
        step = (
            (curr_pos[0] - prev_pos[0], curr_pos[1] - prev_pos[1])
            if prev_pos and curr_pos
            else (0, 0)
        )
        if step == (0, 0) or max(map(abs, step)) > 1:
            start, direction, variation_bits = i, None, 0.0
            continue
        variation_bits += (log2(6) + 1) * (step != direction) + (
            curr_pos[2] != prev_pos[2]
        )
        direction = step
        if i + 1 - start >= _MIN_PATTERN_LENGTH:
            yield Segment(
                "walk",
                start,
                i + 1,
                log2(len(key_positions) * (i + 1 - start)) + variation_bits,
            )
