"""Reject documents using heuristic quality rules, and entire hosts by their rule failure rate.

The raw failure rate is unreliable for hosts with few documents, so a beta prior is fitted to the rates of
all hosts and each host is scored by its posterior mean (empirical Bayes). Small hosts are shrunk towards
the prior, while large hosts stay close to their observed rate.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.columns import apply_text_udf, with_struct_fields
from pulselake.llm.joins import join_lookup
from pulselake.session import materialize

REPEAT_WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long"

# ASCII whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

# Minimum and maximum prior weight, in documents, so that a large host's observed rate always dominates.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Per-document limits (word count and percentages) and the failure rate above which a host is rejected."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    max_host_rate: float = 0.5

    def base_failed(self) -> Column:
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        too_many_symbols = 100 * F.col("n_symbols") > self.max_symbol_percent * F.col(
            "n_words"
        )
        too_many_dup_lines = 100 * F.col(
            "n_dup_lines"
        ) > self.max_dup_line_percent * F.col("n_lines")
        return self.base_failed() | too_many_symbols | too_many_dup_lines


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior on failure rates, parameterised by its mean and weight (effective sample size in documents)."""

    mean: float
    weight: float

    def posterior_mean(self, n_failures: Column, n_documents: Column) -> Column:
        return (n_failures + self.mean * self.weight) / (n_documents + self.weight)


def with_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, computed over the full ``text``. All are 0 for null or blank text.

    ``n_words`` counts words split on ASCII whitespace and ``word_chars`` their code points. ``n_symbols`` counts
    ``SYMBOLS``. ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated n-gram of ``REPEAT_WINDOW_WORDS`` words.
    """
    return with_struct_fields(
        documents, apply_text_udf(_compute_text_metrics, _METRICS_SCHEMA)
    )


def evaluate_rules(
    metrics_df: DataFrame,
    host_col: str = "source",
    rules: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add ``base_failed``, ``rule_failed``, ``host_rate``, ``host_rejected`` and ``kept`` to ``metrics_df``.

    A row is kept if it passes every rule and its host is not rejected. Rows with a null host have a null
    ``host_rate`` and skip the host check. Duplicate rows are each counted and returned; empty input gives empty
    output. ``metrics_df`` is materialized to avoid recomputing the metrics, so drop unneeded columns first.
    """
    flagged = materialize(
        metrics_df.withColumns(
            {"base_failed": rules.base_failed(), "rule_failed": rules.any_failed()}
        )
    )
    rates = compute_host_failure_rates(flagged, host_col).select(
        F.col("host").alias("key"), "n_rows", F.col("rate").alias("value")
    )
    host_rejected = F.coalesce(F.col("host_rate") > rules.max_host_rate, F.lit(False))
    flag_cols = {
        "host_rejected": host_rejected,
        "kept": ~F.col("rule_failed") & ~host_rejected,
    }
    return join_lookup(flagged, F.col(host_col), rates, "host_rate").withColumns(
        flag_cols
    )


def compute_host_failure_rates(flagged: DataFrame, host_col: str) -> DataFrame:
    """Return ``n_rows``, ``n_failed`` (rows with ``rule_failed``) and the smoothed failure ``rate`` per ``host``."""
    counts = flagged.filter(F.col(host_col).isNotNull()).groupBy(
        F.col(host_col).alias("host")
    )
    counts = materialize(
        counts.agg(
            F.count("*").alias("n_rows"), F.count_if("rule_failed").alias("n_failed")
        )
    )
    return counts.withColumn(
        "rate", fit_prior(counts).posterior_mean(F.col("n_failed"), F.col("n_rows"))
    )


def fit_prior(counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial by the method of moments, weighting hosts equally so the largest does not dominate."""
    rate = F.col("n_failed") / F.col("n_rows")
    mean, variance, sampling_noise = counts.agg(
        F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_rows"))
    ).first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if not variance or sampling_noise == 1:
        return BetaPrior(mean or 0.0, max_weight)
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    return BetaPrior(
        mean,
        (
            min(max(1 / correlation - 1, min_weight), max_weight)
            if correlation > 0
            else max_weight
        ),
    )


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    word_chars = len(text.translate(None, _NON_WORD_BYTES))
    n_symbols = len(text) - len(text.translate(None, SYMBOLS))
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(REPEAT_WINDOW_WORDS))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    n_covered = prev_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + REPEAT_WINDOW_WORDS - max(start, prev_end)
            prev_end = start + REPEAT_WINDOW_WORDS
    return n_covered
