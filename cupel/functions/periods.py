"""Run timestamps and calendar periods, all in UTC."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not as local time."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def resolve_run_time(now: datetime | None = None) -> datetime:
    """Return the timestamp shared by all rows of a run: ``now`` if given, else the current time."""
    return to_utc(now) if now else datetime.now(UTC)


def instant(moment: datetime) -> Column:
    """Return a UTC timestamp literal."""
    return F.lit(to_utc(moment))


def get_reporting_periods(day: Column) -> Column:
    """Return the reporting periods containing a day, as ``grain`` and ``period_start`` structs."""
    period_starts = {
        "day": day,
        "week": F.trunc(day, "week"),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    return F.array(
        *[
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in period_starts.items()
        ]
    )
