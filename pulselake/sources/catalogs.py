"""Parse the API's source catalogs, which list the feeds available for each account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake import schemas
from pulselake.sources.bodies import parse_body


def parse_catalogs(catalogs_df: DataFrame) -> DataFrame:
    """Return one row per listing with an ``entries`` array, which is null if missing or malformed."""
    return parse_body(catalogs_df, schemas.CATALOG_BODY).select(
        "listing_id",
        "subject_id",
        "listed_at",
        F.col("payload.dataSource").alias("entries"),
    )


def explode_catalog_entries(catalogs_df: DataFrame) -> DataFrame:
    """Return one row per catalog entry with its values unmodified. Malformed listings produce no rows."""
    return (
        parse_catalogs(catalogs_df)
        .select("*", F.posexplode("entries").alias("entry_index", "entry"))
        .select(
            "listing_id",
            "entry_index",
            "subject_id",
            "listed_at",
            F.col("entry.dataStreamId").alias("source_id"),
            F.col("entry.dataType.name").alias("type_name"),
            F.col("entry.device.uid").alias("device_uid"),
        )
    )


def sources_of_type(substring: str) -> Column:
    """Return the distinct source IDs in ``entries`` whose type name contains ``substring`` (case-insensitive)."""
    matching = F.filter(
        "entries",
        lambda entry: F.lower(entry["dataType"]["name"]).contains(substring.lower()),
    )
    return F.array_distinct(F.array_compact(matching["dataStreamId"]))
