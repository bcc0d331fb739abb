"""Track the ingest time ranges of rolled-back Bronze loads so they are never reprocessed."""

from __future__ import annotations

import json
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.folders import Folder
from cupel.functions.columns import any_of
from cupel.functions.periods import to_utc, instant
from cupel.lakehouse import Lakehouse


def withdraw_loads(lake: Lakehouse, start: datetime, end: datetime) -> None:
    """Mark the loads ingested in ``[start, end)`` as withdrawn."""
    interval = [to_utc(start).isoformat(), to_utc(end).isoformat()]
    if interval not in _stretches(lake):
        _folder(lake).write(f"{uuid4().hex}.json", json.dumps(interval))


def is_withdrawn(lake: Lakehouse) -> Column:
    """Return a predicate matching rows whose ``_ingested_at`` is in a withdrawn time range."""
    ingested_at = F.col("_ingested_at")
    bounds = [
        [instant(datetime.fromisoformat(ts)) for ts in interval]
        for interval in _stretches(lake)
    ]
    return any_of((ingested_at >= start) & (ingested_at < end) for start, end in bounds)


def _stretches(lake: Lakehouse) -> list[list[str]]:
    folder = _folder(lake)
    return [json.loads(folder.read(name)) for name in folder.modified("*.json")]


def _folder(lake: Lakehouse) -> Folder:
    return Folder(lake.spark, f"{lake.bronze.state_path}/withdrawn")
