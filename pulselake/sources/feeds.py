"""Feed configuration: which API feeds to ingest and the metric each maps to."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulselake import schemas
from pulselake.sources.seeds import read_seed

# Feeds are embedded in the query plan as literals. Exceeding this limit indicates that the wrong table was passed.
MAX_FEEDS = 1000

VALUE_FIELDS = ("intVal", "fpVal")


@dataclass(frozen=True)
class Feed:
    """Maps feed ``source_id`` to metric ``data_type``, reading point values from ``value_field``."""

    source_id: str
    data_type: str
    value_field: str

    def __post_init__(self) -> None:
        if self.value_field not in VALUE_FIELDS:
            raise ValueError(
                f"feed {self.source_id}: value_field must be one of {VALUE_FIELDS}"
            )


def collect_feeds(feeds_df: DataFrame) -> list[Feed]:
    """Collect a feed configuration table to the driver as a sorted list of feeds."""
    rows = feeds_df.select("source_id", "data_type", "value_field").take(MAX_FEEDS + 1)
    if len(rows) > MAX_FEEDS:
        raise ValueError(f"the feed settings list more than {MAX_FEEDS} feeds")
    return [Feed(*row) for row in sorted(rows)]


def load_feeds(spark: SparkSession, path: str) -> list[Feed]:
    """Load the feed configuration from a CSV file or Parquet table."""
    if path.endswith(".csv"):
        return collect_feeds(read_seed(spark, path, schemas.METRIC_FEEDS))
    return collect_feeds(spark.read.schema(schemas.METRIC_FEEDS).parquet(path))


def filter_feeds_by_metrics(
    feeds: Sequence[Feed], metrics: Collection[str] | None
) -> list[Feed]:
    """Return the feeds for ``metrics``, or all feeds if ``metrics`` is ``None``."""
    return [feed for feed in feeds if metrics is None or feed.data_type in metrics]


def is_from_feeds(feeds: Sequence[Feed]) -> Column:
    """Return a predicate matching rows whose ``source_id`` belongs to one of ``feeds``."""
    return F.col("source_id").isin([feed.source_id for feed in feeds])


def feed_values(feeds: Sequence[Feed], field: str) -> Column:
    """Return a literal array of each feed's ``field`` value."""
    return F.array(*(F.lit(getattr(feed, field)) for feed in feeds)).cast(
        "array<string>"
    )


def feed_setting(
    feeds: Sequence[Feed], field: str, source_id: Column | str = "source_id"
) -> Column:
    """Look up a feed's ``field`` by ``source_id`` in a literal map. A join would shuffle on only three key values."""
    return F.try_element_at(
        F.map_from_arrays(feed_values(feeds, "source_id"), feed_values(feeds, field)),
        source_id,
    )
