"""Features that distinguish prose from lists, markup, all-caps text and repetition in any space-delimited language."""

from __future__ import annotations

import unicodedata
from collections import Counter
from math import log1p, sqrt
from operator import eq

import numpy as np
from pyspark.sql import Column

from pulselake.llm.columns import apply_text_udf

_CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "punctuation",
    "exclamation",
    "symbol",
)

FEATURES = (
    *(f"{kind}_characters" for kind in _CHARACTER_KINDS[1:]),
    "short_words",
    "long_words",
    "commonest_word",
    "doubled_words",
    "repeated_pairs",
    "repeated_lines",
    "unfinished_lines",
    "log_word_length",
)


def text_features(column: str = "text") -> Column:
    """Return an array of ``FEATURES`` computed over the full text, or null if the text has no words.

    All but the last feature are square roots of ratios, which better separates small ratios from zero.
    """
    kind_lookup = np.array(
        [
            _CHARACTER_KINDS.index(_classify_character(chr(code)))
            for code in range(2**16)
        ],
        np.uint8,
    )
    return apply_text_udf(
        lambda text: _compute_features(text, kind_lookup), "array<double>", column
    )


def _classify_character(character: str) -> str:
    if character.isspace():
        return "space"
    if character in "!?":
        return "exclamation"
    category = unicodedata.category(character)
    if category[0] == "P" and character not in "#%&*/@\\_":
        return "punctuation"
    return (
        "upper"
        if category == "Lu"
        else {"L": "lower", "M": "lower", "N": "digit"}.get(category[0], "symbol")
    )


def _compute_features(text: bytes, kind_lookup: np.ndarray) -> list[float] | None:
    words = text.split()
    if not words:
        return None
    code_units = np.frombuffer(text.decode(errors="replace").encode("utf-16-le"), "<u2")
    char_ratios = np.bincount(
        kind_lookup[code_units], minlength=len(_CHARACTER_KINDS)
    ) / len(code_units)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [stripped for line in text.split(b"\n") if (stripped := line.strip())]
    word_counts = (
        np.count_nonzero(word_lengths <= 3),
        np.count_nonzero(word_lengths >= 20),
        max(Counter(words).values()) - 1,
        sum(map(eq, words, words[1:])),
        len(words) - 1 - len(set(zip(words, words[1:]))),
    )
    line_counts = len(lines) - len(set(lines)), sum(
        not line.endswith((b".", b"?", b"!", b'"')) for line in lines
    )
    ratios = (
        *char_ratios[1:],
        *(count / len(words) for count in word_counts),
        *(count / len(lines) for count in line_counts),
    )
    return [*map(sqrt, ratios), log1p(word_lengths.mean())]
