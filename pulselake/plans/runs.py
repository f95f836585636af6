"""Run scope and progress tracking."""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pulselake.metrics import DEFAULT_METRICS, OVERDUE_AFTER
from pulselake.periods import ALL_TIME, Moment, Period, RunWindow
from pulselake.sources.folders import Folder
from pulselake.warehouse.layout import Warehouse

log = logging.getLogger(__name__)

DEFAULT_LOOKBACK_DAYS = OVERDUE_AFTER.days


@dataclass(frozen=True)
class Run:
    """The scope of a refresh: the points for ``metrics`` (``None`` for all) that start in ``period``.

    A ``full_refresh`` also deletes those metrics' staging and report rows outside the period. Raw log
    rows are always retained. A run with a ``name`` skips steps completed by an earlier attempt with
    the same name; an unnamed run repeats every step, which is slower but equally safe.
    """

    period: Period = ALL_TIME
    metrics: Collection[str] | None = None
    full_refresh: bool = False
    name: str | None = None

    @classmethod
    def of_metrics(
        cls, metrics: Collection[str] = DEFAULT_METRICS, period: Period = ALL_TIME
    ) -> Run:
        """Create a run limited to ``metrics``. Other metrics' rows are preserved, even in rewritten partitions."""
        return cls(period, metrics)

    @classmethod
    def sweep(cls, as_of: Moment, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> Run:
        """Create a lookback run over the whole days before ``as_of`` to capture late-arriving or updated points."""
        return cls(RunWindow.days_before(as_of, lookback_days))

    @classmethod
    def daily(cls, run_date: Moment) -> Run:
        """Create the scheduled daily run, which covers the day before ``run_date``."""
        return cls.sweep(run_date, 1)

    @property
    def key(self) -> str | None:
        """The folder name shared by all attempts of a named run. The same name with a new scope gets a new key."""
        if self.name is None:
            return None
        scope = (
            self.name,
            str(self.period),
            self.metrics and sorted(self.metrics),
            self.full_refresh,
        )
        slug = re.sub("[^0-9A-Za-z]+", "-", self.name)
        return f"run-{slug}-{hashlib.sha256(repr(scope).encode()).hexdigest()[:12]}"


def run_step_once(
    warehouse: Warehouse, run: Run, step: str, action: Callable[[], object]
) -> None:
    """Call ``action`` unless an earlier attempt of ``run`` marked ``step`` as complete in the warehouse."""
    completed_steps = (
        Folder(warehouse.spark, warehouse.progress_folder(run.key)) if run.key else None
    )
    if completed_steps and step in completed_steps:
        log.info("%s: finished in an earlier attempt", step)
        return
    action()
    if completed_steps:
        completed_steps.mark(step)
    log.info("%s: finished", step)
