"""Pipeline runs, each defined by a logical batch date and a processing time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import SparkSession

# Each batch is scheduled for processing at this time on the following day.
SCHEDULED_TIME = time(6, 0)


def now(spark: SparkSession) -> datetime:
    """Return the wall-clock time in the session's time zone."""
    return spark.sql("SELECT localtimestamp()").first()[0]


@dataclass(frozen=True, order=True)
class Run:
    """A single pipeline run.

    ``batch_date`` selects the rows. ``run_time`` timestamps them and sets the as-of date for maturity checks.
    """

    batch_date: date
    run_time: datetime

    @classmethod
    def starting_now(
        cls,
        spark: SparkSession,
        batch_date: date | None = None,
        run_time: datetime | None = None,
    ) -> Run:
        """Create a run. ``run_time`` defaults to now, and ``batch_date`` to the date of ``run_time``."""
        run_time = run_time or now(spark)
        return cls(batch_date or run_time.date(), run_time)

    @classmethod
    def on_schedule(cls, batch_date: date) -> Run:
        """Create the run that processes a batch at its scheduled time the following morning."""
        return cls(
            batch_date, datetime.combine(batch_date + timedelta(days=1), SCHEDULED_TIME)
        )

    @property
    def today(self) -> date:
        return self.run_time.date()

    @property
    def window(self) -> list[date]:
        """The arrival window: the batch date and the previous day, which allows files to arrive one day late."""
        if self.batch_date == date.min:
            return [self.batch_date]
        return [self.batch_date - timedelta(days=1), self.batch_date]


def scheduled_runs(start: date, end: date) -> list[Run]:
    """Return one scheduled run per batch date from ``start`` through ``end``, including weekends."""
    return [
        Run.on_schedule(start + timedelta(days=offset))
        for offset in range((end - start).days + 1)
    ]


def window_days(runs: Sequence[Run]) -> list[date]:
    """Return the sorted, distinct dates covered by the runs' arrival windows."""
    return sorted({day for run in runs for day in run.window})
