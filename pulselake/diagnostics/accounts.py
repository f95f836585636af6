"""Account diagnostics derived from the catalogs: available feeds and shared devices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.operators.components import connected_components
from pulselake.operators.skew import with_group_aggregate
from pulselake.sources.catalogs import (
    explode_catalog_entries,
    parse_catalogs,
    sources_of_type,
)
from pulselake.sources.feeds import Feed, is_from_feeds


def list_available_sources(
    catalogs_df: DataFrame, feeds: Sequence[Feed], type_substring: str
) -> DataFrame:
    """List each account's feeds whose type contains ``type_substring``, with listing times and load status."""
    parsed_df = parse_catalogs(catalogs_df).filter(F.col("entries").isNotNull())
    latest_listing = F.max(F.struct("listed_at", "listing_id"))
    latest_listings_df = parsed_df.groupBy("subject_id").agg(
        latest_listing.alias("newest")
    )
    return (
        parsed_df.withColumn("source_id", F.explode(sources_of_type(type_substring)))
        .groupBy("subject_id", "source_id")
        .agg(F.min("listed_at").alias("first_listed"), latest_listing.alias("last"))
        .join(latest_listings_df, "subject_id")
        .select(
            "subject_id",
            "source_id",
            "first_listed",
            F.col("last.listed_at").alias("last_listed"),
            (F.col("last") == F.col("newest")).alias("still_listed"),
            is_from_feeds(feeds).alias("is_loaded"),
        )
    )


def group_accounts_by_device(catalogs_df: DataFrame) -> DataFrame:
    """Group accounts into connected components by shared devices, using the lowest subject ID as the group ID."""
    account_devices_df = (
        explode_catalog_entries(catalogs_df)
        .filter(F.col("device_uid") != "")
        .select("subject_id", "device_uid")
        .distinct()
    )
    # Linking a device's users to one representative yields the same components as linking every pair.
    edges_df = with_group_aggregate(
        account_devices_df,
        "device_uid",
        "subject_id",
        "first_user",
        F.min,
        F.col("subject_id"),
    ).drop("device_uid")
    members_df = (
        catalogs_df.select("subject_id")
        .distinct()
        .join(
            connected_components(edges_df).toDF("subject_id", "group_id"),
            "subject_id",
            "left",
        )
        .withColumn("group_id", F.coalesce("group_id", "subject_id"))
    )
    return with_group_aggregate(
        members_df, "group_id", "subject_id", "group_size", F.sum, F.lit(1)
    )
