"""Track the subject-days changed by each append to a log, so a refresh can find them without scanning the log."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from pulselake.session import bounded_tasks
from pulselake.sources.folders import Folder, read_partitions
from pulselake.warehouse.table import Table


class TrackedLog(Table):
    """A log table that writes a change record to a sibling directory on each append.

    Changes are tracked by when rows arrive, not by their timestamps.
    """

    def append(self, df: DataFrame) -> None:
        """Append ``df`` and record the subject-days it changes. ``df`` is evaluated twice.

        The change record is written first, so a crash can leave an extra record but never an untracked append.
        """
        changed_days = (
            df.select("subject_id", self.spec.row_day().alias(self.spec.day))
            .dropna()
            .distinct()
        )
        with bounded_tasks(df):
            changed_days.write.parquet(f"{self._notes.path}/load={uuid.uuid4()}")
            self.add_untracked(df)

    def add_untracked(self, df: DataFrame) -> None:
        """Append ``df`` without a change record, for callers that update the downstream tables themselves."""
        super().append(df)

    @contextmanager
    def pending_changes(self) -> Iterator[DataFrame]:
        """Yield the ``subject_id`` and day of all pending appends. They remain pending if the block raises."""
        done_markers = Folder(self.spark, f"{self._notes.path}/_done")
        pending_loads = sorted({*self._notes.names()} - {*done_markers.names()})
        paths = [f"{self._notes.path}/{load}" for load in pending_loads]
        changes = read_partitions(
            self.spark,
            self._notes.path,
            paths,
            f"subject_id BIGINT, {self.spec.day} DATE",
        )
        yield changes.drop("load").distinct()
        for load in pending_loads:
            done_markers.mark(load)

    @property
    def _notes(self) -> Folder:
        return Folder(self.spark, f"{self.path}_changes")
