"""Cluster documents that are near duplicates of each other, directly or transitively.

1. Compute a MinHash signature for each distinct text. The smallest id represents its exact duplicates.
2. Texts whose signatures match in a whole band share an LSH bucket and become candidates. Buckets with
   the same smallest member form one neighbourhood, which avoids shuffling a text once per band.
3. Partition neighbourhoods into tiles of bounded size. Within a tile, prune candidates with the Bayesian
   test and verify the rest exactly. A tile emits at most one edge per text rather than every pair.
4. Compute connected components from the edges. At this point a large neighbourhood has only been compared
   within its tiles, which is enough to connect a cluster of near duplicates. Texts outside its largest
   component are then compared with all its other texts, so no connection is missed.

The cost is therefore linear for a cluster of exact or near duplicates. It is quadratic, though distributed
across tiles, only for texts that share a bucket with very many others that they are not connected to.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulselake.llm.columns import (
    apply_text_udf,
    get_temp_column_name,
    with_struct_fields,
)
from pulselake.llm.joins import broadcast_if_small
from pulselake.llm.minhash import BYTES_PER_HASH, SimilarityConfig
from pulselake.operators.components import connected_components
from pulselake.operators.skew import enable_skew_split
from pulselake.session import materialize

# Tiles are sized by weight. A text's weight is ceil(n_shingles / _SHINGLES_PER_WEIGHT).
_SHINGLES_PER_WEIGHT = 1024
FIRST_TILE_WEIGHT = 64
BLOCK_WEIGHT = 256

# One in this many texts is also assigned to a second tile of its neighbourhood, to connect the tiles.
_BRIDGE_INTERVAL = 4


def group_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the cluster's smallest ``doc_id``) and ``kept`` (true for that id).

    Null and blank texts have no shingles and match nothing. Rows with the same id count as one document,
    linked through any of their texts. A row with a null id is only grouped with its exact duplicates; if none
    of them has an id, its component is null and it is kept. Returns one row per input row.
    """
    group_col = get_temp_column_name(documents, "group")
    key_col = get_temp_column_name(documents, "key")
    cluster = F.col(group_col)
    clusters = _cluster_distinct_texts(documents, config).select(
        F.struct("*").alias(group_col)
    )
    # Put the join key in its own column so the texts are only shuffled if the caller selects them.
    joined = documents.withColumn(key_col, _text_key()).join(
        clusters, F.col(key_col) == cluster["text_key"], "left"
    )
    is_canonical = F.col("doc_id").eqNullSafe(cluster["component_id"]).alias("kept")
    return with_struct_fields(
        joined,
        F.struct(f"{group_col}.n_shingles", f"{group_col}.component_id", is_canonical),
    ).drop(group_col, key_col)


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows ``group_near_duplicates`` keeps, deduplicated by id and text, with the input schema."""
    key_col = get_temp_column_name(documents, "identity")
    row_number_col = get_temp_column_name(documents, "copy")
    clusters = _cluster_distinct_texts(documents, config)
    canonical_keys = clusters.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical_keys = canonical_keys.select(
        F.struct("doc_id", "text_key").alias(key_col)
    )
    dedup_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), _text_key().alias("text_key")
    )
    tiebreaker = F.to_json(F.struct(documents["*"]).dropFields("text"))
    canonical_rows = documents.withColumn(key_col, dedup_key).join(
        canonical_keys, key_col, "left_semi"
    )
    ranked = canonical_rows.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker)),
    )
    return ranked.filter(F.col(row_number_col) == 1).drop(key_col, row_number_col)


def _text_key() -> Column:
    """Build the exact-deduplication key: the text's SHA-256, or an id-based key for null and blank texts."""
    has_words = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    id_key = F.concat_ws(":", F.lit("id"), "doc_id").cast("binary")
    return F.when(has_words, F.unhex(F.sha2("text", 256))).otherwise(id_key)


def _cluster_distinct_texts(
    documents: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per ``text_key`` with its smallest ``doc_id``, ``n_shingles`` and ``component_id``."""
    keyed = documents.select(
        F.col("doc_id").cast("long"), _text_key().alias("text_key"), "text"
    )
    sketched = with_struct_fields(
        keyed, apply_text_udf(config.sketch, "n_shingles long, signature binary")
    )
    min_exprs = (
        F.min(column).alias(column) for column in ("doc_id", "n_shingles", "signature")
    )
    sketches = materialize(sketched.groupBy("text_key").agg(*min_exprs))

    eligible_sketches = sketches.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    members = materialize(_build_candidate_neighbourhoods(eligible_sketches, config))
    texts = materialize(_get_candidate_texts(members, eligible_sketches, keyed))
    total_weights = enable_skew_split(
        members.groupBy("pivot").agg(F.sum("weight").alias("total"))
    )
    members = members.join(total_weights, "pivot")
    components = connected_components(
        _find_similarity_edges(_build_initial_tiles(members), texts, config)
    )
    tiles = materialize(
        _build_remaining_tiles(
            members.filter(F.col("total") > FIRST_TILE_WEIGHT), components
        )
    )
    if not tiles.isEmpty():
        components = _merge_components(
            components,
            connected_components(_find_similarity_edges(tiles, texts, config)),
        )

    clustered = sketches.join(components.toDF("doc_id", "least"), "doc_id", "left")
    component_id = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("least")), "doc_id")
    return clustered.select(
        "text_key", "doc_id", "n_shingles", component_id.alias("component_id")
    )


def _build_candidate_neighbourhoods(
    sketches: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each ``doc_id`` with the ``pivot`` (smallest id) of its shared buckets and their ``bands`` bitmask."""
    band = F.col("band")
    band_bytes = config.band_hashes * BYTES_PER_HASH
    entries = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    ).select(
        F.xxhash64(
            band, F.substr("signature", band * band_bytes + 1, F.lit(band_bytes))
        ).alias("bucket"),
        "doc_id",
        "band",
        F.ceil(F.col("n_shingles") / _SHINGLES_PER_WEIGHT).alias("weight"),
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = enable_skew_split(buckets.filter(F.col("size") > 1).drop("size"))
    band_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), band)
    ).alias("bands")
    return (
        entries.join(shared_buckets, "bucket")
        .groupBy("doc_id", "pivot")
        .agg(band_mask, F.max("weight").alias("weight"))
    )


def _get_candidate_texts(
    members: DataFrame, sketches: DataFrame, keyed: DataFrame
) -> DataFrame:
    """Return the ``signature`` and ``text`` of every candidate ``doc_id``."""
    candidate_ids = broadcast_if_small(materialize(members.select("doc_id").distinct()))
    signatures, texts = (
        df.join(candidate_ids, "doc_id", "left_semi") for df in (sketches, keyed)
    )
    join_keys = ["doc_id", "text_key"]
    return signatures.join(texts.dropDuplicates(join_keys), join_keys).select(
        "doc_id", "signature", "text"
    )


def _build_initial_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into blocks, each compared with itself. Small ones form a single block."""
    num_blocks = F.ceil(F.col("total") / FIRST_TILE_WEIGHT)
    primary_block, bridge_block = (
        F.pmod(_seeded_member_hash(seed), num_blocks) for seed in (1, 2)
    )
    block_ids = F.array_distinct(
        F.array(
            primary_block,
            F.when(
                F.pmod(_seeded_member_hash(3), _BRIDGE_INTERVAL) == 0, bridge_block
            ).otherwise(primary_block),
        )
    )
    tile_cols = {
        "low": F.col("block"),
        "high": F.col("block"),
        "group": F.col("doc_id"),
    }
    return members.withColumn("block", F.explode(block_ids)).withColumns(tile_cols)


def _build_remaining_tiles(members: DataFrame, components: DataFrame) -> DataFrame:
    """In each neighbourhood, pair every block of outliers (texts outside the largest component) with every block."""
    labelled = members.join(components.toDF("doc_id", "least"), "doc_id", "left")
    labelled = labelled.withColumn("group", F.coalesce("least", "doc_id"))
    component_weights = labelled.groupBy("pivot", "group").agg(
        F.sum("weight").alias("weight")
    )
    largest = component_weights.groupBy("pivot").agg(
        F.max(F.struct("weight", "group")).alias("largest")
    )
    unresolved = labelled.join(enable_skew_split(largest), "pivot").filter(
        F.col("largest.weight") < F.col("total")
    )

    is_outlier = F.col("group") != F.col("largest.group")
    num_outlier_blocks = F.ceil(
        (F.col("total") - F.col("largest.weight")) / BLOCK_WEIGHT
    )
    num_main_blocks = F.ceil(F.col("largest.weight") / BLOCK_WEIGHT)
    block = F.when(
        is_outlier, F.pmod(_seeded_member_hash(4), num_outlier_blocks)
    ).otherwise(num_outlier_blocks + F.pmod(_seeded_member_hash(4), num_main_blocks))
    num_partners = num_outlier_blocks + F.when(is_outlier, num_main_blocks).otherwise(0)
    paired = unresolved.withColumn("block", block).withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tile_cols = F.least("block", "partner").alias("low"), F.greatest(
        "block", "partner"
    ).alias("high")
    return paired.select("pivot", *tile_cols, "block", "doc_id", "bands", "group")


def _seeded_member_hash(seed: int) -> Column:
    return F.xxhash64("doc_id", "pivot", F.lit(seed))


def _find_similarity_edges(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges between the groups of similar texts in each tile (the block pair ``low``, ``high``)."""
    tile_key = "pivot", "low", "high"
    tile_texts = tiles.select(*tile_key, "block", "doc_id", "bands", "group").join(
        texts.hint("merge"), "doc_id"
    )
    return tile_texts.groupBy(*tile_key).applyInArrow(
        lambda tile: _find_tile_edges(config, tile), "group long, least long"
    )


def _find_tile_edges(config: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return one tile's edges. Each pair is evaluated only once, in the neighbourhood of its first shared band."""
    low, high, block, bands, group = (
        tile[name].to_numpy() for name in ("low", "high", "block", "bands", "group")
    )
    is_candidate = (
        (group[:, None] != group)
        & (bands[:, None] & bands != 0)
        & ((block[:, None] != block) | (low == high))
    )
    pairs = np.argwhere(np.triu(is_candidate))
    signatures = config.as_matrix(tile["signature"].combine_chunks())
    pairs = pairs[
        bands[pairs[:, 0]] >> config.first_shared_band(signatures, pairs) & 1 == 1
    ]
    texts = tile["text"].cast(pa.large_binary()).to_pylist()
    merged_group = np.array(
        config.merged_groups(texts, group.tolist(), config.survivors(signatures, pairs))
    )
    return pa.table(
        {
            "group": group[group != merged_group],
            "least": merged_group[group != merged_group],
        }
    )


def _merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Relabel ``components`` using ``merges``, the connected components of their smallest nodes."""
    joined = components.join(merges.toDF("least", "merged"), "least", "left")
    return joined.select(
        "node", F.coalesce("merged", "least").alias("least")
    ).unionByName(merges)
