"""Detect training documents that contain benchmark passages, using a positional index of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.phrase_index import PhraseIndex, words
from pulselake.session import scratch_folder

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    min_hit_percent: int = MIN_HIT_PERCENT,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Flag ``documents`` by their overlap with the ``window``-word n-grams of ``benchmark`` (``item_id, text``).

    Adds ``n_words``, ``matches`` (from ``PhraseIndex.search``), ``n_hit`` (words covered by any match), the
    sorted matching ``item_ids``, and ``contaminated``, which is true when ``n_hit`` is positive and at least
    ``min_hit_percent`` percent of ``n_words``. ``slop`` allows that many extra words within a match. Pass a
    prebuilt ``index`` of these documents to reuse it across benchmarks; otherwise one is built in the shared
    scratch directory.

    An item shorter than ``window`` is a single n-gram, and an item with no words matches nothing. Items with a
    null id count toward ``n_hit`` but are omitted from ``item_ids``, which is deduplicated. Null or empty
    documents have no words and are never flagged, and an empty benchmark flags nothing. Each input row
    produces one output row, evaluated on its own text.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    index = index or PhraseIndex.build(
        documents, scratch_folder(documents.sparkSession, "postings")
    )
    search_results = index.search(
        documents, _build_benchmark_ngrams(benchmark, window), slop
    )
    item_ids = F.sort_array(F.array_distinct(F.flatten("matches.label")))
    n_hit = F.col("n_hit")
    annotated = search_results.withColumns(
        {"n_hit": _count_covered_words(F.col("matches")), "item_ids": item_ids}
    )
    return annotated.withColumn(
        "contaminated",
        (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words")),
    )


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each distinct n-gram as ``words``, labelled with the ids of the items that contain it."""
    items = benchmark.select("item_id", words(F.col("text")).alias("all")).filter(
        F.size("all") > 0
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1))
    )
    ngrams = items.withColumn("first", F.explode(start_positions))
    return ngrams.groupBy(F.slice("all", "first", window).alias("words")).agg(
        F.collect_set("item_id").alias("label")
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def make_state(covered: Column, max_end: Column) -> Column:
        return F.struct(covered.alias("covered"), max_end.alias("reach"))

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["end"])
        return make_state(
            acc["covered"] + max_end - F.greatest(acc["reach"], match["start"]), max_end
        )

    return F.aggregate(matches, make_state(F.lit(0), F.lit(0)), merge_match)[
        "covered"
    ].cast("long")
