"""Queries that run each corpus operator on a full table in ``data_dir`` and return a compact audit row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import quality_classifier, quality_rules, secret_scan, tokenization
from pulselake.llm.columns import encode_utf8
from pulselake.llm.corpus import read_table
from pulselake.llm.decontamination import mark_contamination
from pulselake.llm.minhash import SimilarityConfig
from pulselake.llm.near_duplicates import group_near_duplicates
from pulselake.llm.repeated_spans import remove_repeated_spans
from pulselake.llm.sharding import assign_shards
from pulselake.llm.site_templates import extract_main_text
from pulselake.session import materialize

PIECE_MODEL = "piece_bpe_32k.model"


def default_piece_model() -> str:
    """Return the path to ``PIECE_MODEL`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarise the matching benchmark items."""
    flagged = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    summary_cols = F.size("item_ids").cast("long").alias("n_items"), F.sha2(
        item_ids, 256
    ).alias("items_sha256")
    return flagged.select("doc_id", "n_words", "n_hit", *summary_cols, "contaminated")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent)
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its fixed-pattern findings, and all finding spans."""
    scanned = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    count_cols = {
        f"n_{kind}": F.size(F.filter("secrets.kind", F.lit(kind).eqNullSafe)).cast(
            "long"
        )
        for kind in secret_scan.KINDS
    }
    fixed_findings = F.filter(
        "secrets", lambda finding: finding["kind"].isin(*secret_scan.FIXED_KINDS)
    )
    span_cols = {
        "base_sha256": F.sha2(secret_scan.format_findings(fixed_findings), 256),
        "spans": secret_scan.format_findings(F.col("secrets")),
    }
    return scanned.withColumns(count_cols | span_cols).select(
        "doc_id", "n_assign", "n_access", "n_hex", *span_cols, "n_guess"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on positive labels from two thirds of the ids. The rest are ``held_out``."""
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(
        1
    )
    trusted = read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~held_out
    )
    features_df = quality_classifier.with_features(
        read_table(spark, data_dir, "documents")
    )
    features_df = materialize(features_df.select("doc_id", "features"))
    model = quality_classifier.fit(features_df, trusted)
    scored = quality_classifier.score(features_df, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        F.lit(model.prior).alias("prior"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_template_blocks",
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None, seed: int = 0
) -> DataFrame:
    """Return a sampled SentencePiece encoding of each document and whether it round-trips to the original text."""
    documents = read_table(spark, data_dir, "documents")
    encoded = tokenization.encode(
        documents, model_path or default_piece_model(), seed=seed
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by bytes, so adding one would move every boundary."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(encode_utf8("text"))
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(documents, shards).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its source's smoothed failure rate, and whether it is kept."""
    metrics_df = quality_rules.with_quality_metrics(
        read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    )
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    result_cols = "base_failed", "kept", "rule_failed", "host_rate", "host_rejected"
    return quality_rules.evaluate_rules(metrics_df.drop("text")).select(
        "doc_id", *metric_cols, *result_cols
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate spans of at least 100 bytes, and hash the remaining bytes."""
    deduplicated = remove_repeated_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    summary_cols = F.size("removed").cast("long").alias("n_spans"), F.sha2(
        "kept_bytes", 256
    ).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_bytes", "n_removed", *summary_cols)
