"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the corpus tables. All stages except the
last preserve the columns of ``docs``. The first stage drops null and blank texts, and the second drops duplicate
rows. A stage run in isolation handles such rows as documented by its operator. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake.llm import quality_rules, tokenization
from pulselake.llm.corpus import read_table
from pulselake.llm.decontamination import mark_contamination
from pulselake.llm.near_duplicates import drop_near_duplicates
from pulselake.llm.queries import default_piece_model
from pulselake.llm.secret_scan import scan_secrets
from pulselake.session import scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    evaluated_df = quality_rules.evaluate_rules(
        quality_rules.with_quality_metrics(_stash_columns(docs, "source"))
    )
    return _restore_columns(evaluated_df.filter("kept"), docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in 13-grams that also appear in the benchmark."""
    flagged_df = mark_contamination(
        _stash_columns(docs, "doc_id"), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(flagged_df.filter(~F.col("contaminated")), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for the redacted texts."""
    scanned_df = scan_secrets(_stash_columns(docs))
    n_chars = F.when(F.size("secrets") > 0, F.length("redacted")).otherwise(
        F.col("aside.n_chars")
    )
    column_updates = {
        "text": F.col("redacted"),
        "aside": F.col("aside").withField("n_chars", n_chars),
    }
    return _restore_columns(scanned_df.withColumns(column_updates), docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with sampled ``token_ids``, and add ``n_tokens`` and ``round_trip``."""
    return tokenization.encode(docs, default_piece_model()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply ``STAGES`` to ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def _stash_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``text`` and ``required_cols``, and copy all columns except ``text`` into the ``aside`` struct.

    The struct protects the original columns from name collisions with columns added later.
    """
    return docs.select(
        "text", *required_cols, F.struct("*").dropFields("text").alias("aside")
    )


def _restore_columns(stashed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` from a DataFrame prepared by ``_stash_columns``."""
    return stashed_df.select(
        *(
            name if name == "text" else F.col("aside")[name].alias(name)
            for name in docs.columns
        )
    )
