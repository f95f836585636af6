"""A positional inverted index with phrase and proximity search, implemented entirely in Spark SQL.

The index is partitioned by document: each task writes the postings for its own documents, sorted by
term. Building it needs no shuffle, and a frequent term's posting list stays spread across partitions.

A search uses only the posting lists of each phrase's rarest terms. Subtracting the term's offset in the
phrase from a posting's position gives a candidate start, and candidates in the intersection of those lists
are verified word by word. Terms and documents are stored as hashes; verification makes collisions harmless.
Only texts with a candidate are shuffled for verification, provided their keys are small enough to broadcast.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulselake.llm.columns import get_temp_column_name, with_struct_fields
from pulselake.llm.joins import broadcast_if_small, join_lookup
from pulselake.operators.skew import enable_skew_split
from pulselake.session import materialize

# ASCII letters and digits, plus all non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_POSTINGS_SCHEMA = "term bigint, document bigint, position int"

NUM_RAREST_TERMS = 2


def words(text: Column) -> Column:
    """Tokenize ``text`` into words and lowercase A-Z. Null text yields an empty array."""
    return F.transform(_tokenize(text), _lowercase_ascii)


@dataclass(frozen=True)
class PhraseIndex:
    """A persisted index whose ``postings`` have one ``term, document, position`` row per word in the corpus."""

    postings: DataFrame

    @classmethod
    def build(cls, documents: DataFrame, path: str) -> PhraseIndex:
        """Index every word in the ``text`` column and write the postings to the new directory ``path``."""
        tokens = F.posexplode(_tokenize(F.col("text"))).alias("position", "word")
        keyed = documents.select(_document_key().alias("document"), "text").select(
            "document", tokens
        )
        postings = keyed.select(
            F.xxhash64(_lowercase_ascii(F.col("word"))).alias("term"),
            "document",
            "position",
        )
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PhraseIndex:
        """Load an existing index from ``path``."""
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def search(
        self, documents: DataFrame, phrases: DataFrame, slop: int = 0
    ) -> DataFrame:
        """Add ``n_words`` and ``matches`` to the indexed ``documents``.

        ``phrases`` must contain distinct, non-empty ``words`` arrays, each with a ``label`` of any sortable type.
        A phrase matches where its words appear in order with at most ``slop`` intervening words in total. Each
        match has ``start`` and ``end`` (zero-based word offsets, end exclusive), its number of ``gaps`` and the
        ``label``. Matches are sorted by start. All rows are returned, including those with null or duplicate ids.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrases = materialize(
            phrases.select(F.xxhash64("words").alias("phrase"), "words", "label")
        )
        key_col = get_temp_column_name(documents, "document")
        candidates_col = get_temp_column_name(documents, "places")
        starts = materialize(
            self._intersect(self._rarest_terms(phrases), slop).withColumnRenamed(
                "document", key_col
            )
        )
        candidate_keys = broadcast_if_small(
            materialize(starts.select(key_col).distinct())
        )
        phrase_starts = starts.join(broadcast_if_small(phrases), "phrase")
        candidates = phrase_starts.groupBy(key_col).agg(
            F.collect_list(F.struct("start", "words", "label")).alias(candidates_col)
        )

        keyed = documents.withColumn(key_col, _document_key())
        text = F.col("text")
        candidate_docs = keyed.join(candidate_keys, key_col, "left_semi").join(
            enable_skew_split(candidates), key_col
        )
        verified_docs = with_struct_fields(
            candidate_docs,
            F.struct(
                _verify_matches(text, F.col(candidates_col), slop).alias("matches")
            ),
        ).drop(candidates_col)
        unmatched_docs = keyed.join(candidate_keys, key_col, "left_anti").withColumn(
            "matches", F.array()
        )
        return (
            verified_docs.unionByName(unmatched_docs)
            .drop(key_col)
            .withColumn("n_words", F.size(_tokenize(text)).cast("long"))
        )

    def _rarest_terms(self, phrases: DataFrame) -> DataFrame:
        """Build a lookup table of each phrase's rarest terms, with their posting counts and uses in phrases.

        Each use has a bitmask encoding its rarity rank. If a phrase has fewer than ``NUM_RAREST_TERMS`` terms,
        its last-ranked term also sets the remaining bits.
        """
        terms = phrases.select(
            "phrase",
            F.size("words").alias("length"),
            F.posexplode("words").alias("offset", "word"),
        )
        terms = terms.withColumn("term", F.xxhash64("word"))
        term_counts = self.postings.groupBy("term").agg(F.count("*").alias("n_rows"))
        rarity_window = Window.partitionBy("phrase").orderBy(
            F.asc_nulls_first("n_rows"), "offset"
        )
        ranked = terms.join(enable_skew_split(term_counts), "term", "left").withColumn(
            "rank", F.row_number().over(rarity_window)
        )
        rank_bit = F.pow(F.lit(2), F.col("rank") - 1).cast("int")
        rank_mask = F.when(
            F.col("rank") == F.col("length"), 2**NUM_RAREST_TERMS - rank_bit
        ).otherwise(rank_bit)
        rarest_terms = ranked.filter(
            (F.col("rank") <= NUM_RAREST_TERMS) & F.col("n_rows").isNotNull()
        )
        term_uses = F.collect_list(
            F.struct("phrase", "offset", rank_mask.alias("bits"))
        )
        return materialize(
            rarest_terms.groupBy(F.col("term").alias("key"), "n_rows").agg(
                term_uses.alias("value")
            )
        )

    def _intersect(self, rarest_terms: DataFrame, slop: int) -> DataFrame:
        """Intersect the posting lists of each phrase's rarest terms into ``document, phrase, start`` candidates."""
        matched_postings = join_lookup(
            self.postings, F.col("term"), rarest_terms, "uses"
        ).filter(F.col("uses").isNotNull())
        term_hits = matched_postings.select("document", "position", F.inline("uses"))
        max_start = F.col("position") - F.col("offset")
        starts = term_hits.withColumn(
            "start", F.explode(F.sequence(max_start - slop, max_start))
        ).filter(F.col("start") >= 0)
        start_masks = starts.groupBy("document", "phrase", "start").agg(
            F.bit_or("bits").alias("bits")
        )
        return start_masks.filter(F.col("bits") == 2**NUM_RAREST_TERMS - 1).drop("bits")


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_WORD_PATTERN), 0)


def _lowercase_ascii(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but would also change non-ASCII letters."""
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
    )


def _verify_matches(text: Column, candidates: Column, slop: int) -> Column:
    """Return sorted matches for the ``candidates`` at which ``text`` contains the full phrase."""

    def find_matches(text_words: Column) -> Column:
        matches = F.transform(
            candidates, lambda candidate: _match_at(text_words, candidate, slop)
        )
        return F.sort_array(F.array_compact(matches))

    # Bind the words to a lambda argument so the text is tokenized once rather than once per candidate.
    return F.transform(F.array(words(text)), find_matches)[0]


def _match_at(text_words: Column, candidate: Column, slop: int) -> Column:
    """Return the shortest match beginning at the start position of ``candidate``, or null if there is none."""
    start = candidate["start"]
    phrase = candidate["words"]
    length = F.size(phrase)

    def update_state(state: Column, word: Column) -> Column:
        is_next = word.eqNullSafe(F.get(phrase, state["found"]))
        is_gap = ~is_next & (state["found"] < length)
        return _make_match_state(
            state["found"] + is_next.cast("int"), state["gaps"] + is_gap.cast("int")
        )

    def finalize_match(state: Column) -> Column:
        gaps = state["gaps"]
        span = start.alias("start"), (start + length + gaps).alias("end")
        is_full_match = (state["found"] == length) & (
            F.get(text_words, start) == phrase[0]
        )
        return F.when(
            is_full_match,
            F.struct(*span, gaps.alias("gaps"), candidate["label"].alias("label")),
        )

    return F.aggregate(
        F.slice(text_words, start + 1, length + slop),
        _make_match_state(F.lit(0), F.lit(0)),
        update_state,
        finalize_match,
    )


def _make_match_state(num_matched: Column, num_gaps: Column) -> Column:
    return F.struct(num_matched.alias("found"), num_gaps.alias("gaps"))
