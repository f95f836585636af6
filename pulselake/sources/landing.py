"""Landing zones that store API responses as JSON Lines, one per line, with each body kept as raw text."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from pulselake import schemas
from pulselake.session import scratch_folder
from pulselake.sources.folders import Folder, unique_attempt_options

# Spark defaults to millisecond precision, which could give two extractions the same timestamp.
_WRITE_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Bodies compress well because every point repeats the same keys. Gzip is not splittable, so cap the records per file.
_FILE_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "5000"}

# A malformed body goes to the reject table, but a malformed line indicates a corrupt file and fails the job.
_READ_OPTIONS = {"mode": "FAILFAST", "timeZone": "UTC", "maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming API responses whose DDL schema is given by ``columns``."""

    spark: SparkSession
    path: str
    columns: str = schemas.FEED_RESPONSES

    @classmethod
    def scratch(
        cls, spark: SparkSession, schema: str = schemas.FEED_RESPONSES
    ) -> LandingZone:
        """Return a new scratch landing zone under the session's shared directory."""
        return cls(spark, scratch_folder(spark, "landing"), schema)

    def exists(self) -> bool:
        return Folder(self.spark, self.path).exists()

    def subfolder(self, name: str) -> LandingZone:
        """Return the landing zone for one run's subdirectory. Pass ``*`` to read all runs."""
        return replace(self, path=f"{self.path}/{name}")

    def land(self, responses_df: DataFrame) -> LandingZone:
        """Append responses as compressed files, which can coexist with uncompressed ones."""
        responses_df.write.mode("append").options(
            **_WRITE_OPTIONS, **_FILE_OPTIONS, **unique_attempt_options()
        ).json(self.path)
        return self

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(self.columns)
            .options(**_READ_OPTIONS)
            .json(self.path)
        )

    def stream(self, **options: str | int) -> DataFrame:
        """Read responses as a stream. ``options``, such as ``maxBytesPerTrigger``, are passed to the file source."""
        return (
            self.spark.readStream.schema(self.columns)
            .options(**_READ_OPTIONS, **options)
            .json(self.path)
        )
