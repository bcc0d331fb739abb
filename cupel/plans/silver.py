"""Bronze to Silver: validate, deduplicate to each event's latest delivery, and upsert."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cupel.events import DELIVERY_ORDER, REQUIRED_COLUMNS
from cupel.functions.columns import quoted, require_columns
from cupel.functions.periods import resolve_run_time
from cupel.lakehouse import Lakehouse
from cupel.operators.dedup import get_latest_per_key
from cupel.operators.enrich import cast_columns, with_audit_timestamp, with_date
from cupel.operators.skew import join_lookup
from cupel.operators.validation import report_quality, filter_valid_rows
from cupel.plans.event_index import EventIndex
from cupel.plans.silver_merge import stage_merge
from cupel.plans.upstream import warn_if_missing
from cupel.plans.withdrawals import is_withdrawn, withdraw_loads
from cupel.scratch import job_scratch, materialize, scratch_folder
from cupel.sinks.upsert import delete_and_insert, find_partitions_with_keys
from cupel.sinks.writer import Positions, TableWriter
from cupel.sources.tables import read_full_table, read_new_loads

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SilverRules:
    """Casting, validation and deduplication rules for the Silver table.

    Attributes:
        types: columns to cast before validation, e.g. for a feed that sends only strings.
        required: columns that must be non-null after casting for a row to be valid.
        order_by: columns that rank an event's deliveries for deduplication. The first must exist;
            the others are tiebreakers and are skipped if the feed lacks them.
        count_as: optional name of a column that counts each event's valid deliveries. Requires
            each delivery to be merged exactly once, so it is unsuitable for a linked Bronze table.
    """

    types: Mapping[str, str] = field(default_factory=dict)
    required: Sequence[str] = REQUIRED_COLUMNS
    order_by: Sequence[str] = DELIVERY_ORDER
    count_as: str | None = None

    def __post_init__(self) -> None:
        if "event_id" not in self.required:
            raise ValueError("event_id is Silver's key and must be required")

    def order_in(self, df: DataFrame) -> list[str]:
        """Return the ``order_by`` columns present in ``df``."""
        return [name for name in self.order_by if name in df.columns]

    def index_of(self, lake: Lakehouse) -> EventIndex:
        """Return the event index with the columns needed to merge under these rules."""
        return EventIndex(
            lake, [*self.order_by, *([self.count_as] if self.count_as else [])]
        )

    def winners(self, deliveries: DataFrame, processed_at: datetime) -> DataFrame:
        """Return each event's latest valid delivery as a Silver row. Input must already be cast."""
        valid = filter_valid_rows(deliveries, self.required)
        latest = get_latest_per_key(
            valid, ["event_id"], self.order_in(valid), self.count_as
        )
        return with_audit_timestamp(
            with_date(latest), "_silver_processed_at", processed_at
        )


DEFAULT_RULES = SilverRules()

# Order messages by delivery time, since their ingest time only identifies the batch.
MESSAGE_RULES = SilverRules(order_by=("delivered_at", *DELIVERY_ORDER[1:]))


@dataclass(frozen=True)
class SilverCounts:
    """Row counts for a run: deliveries read, deliveries rejected and events upserted."""

    read: int = 0
    rejected: int = 0
    written: int = 0


def transform(
    lake: Lakehouse, rules: SilverRules = DEFAULT_RULES, *, now: datetime | None = None
) -> SilverCounts:
    """Merge unprocessed Bronze loads into Silver, creating the table on the first run."""
    if warn_if_missing(lake.bronze, "the Silver job"):
        return SilverCounts()
    with lake.silver.writer() as writer:
        backlog = read_new_loads(lake.bronze, lake.silver)
        if backlog is None:
            log.info("%s has no new loads", lake.bronze.name)
            return SilverCounts()
        return upsert_deliveries(
            lake, writer, backlog.rows, backlog.positions, rules, now=now
        )


def read_pending_deliveries(lake: Lakehouse) -> DataFrame:
    """Return the Bronze rows that the next ``transform`` would read."""
    backlog = read_new_loads(lake.bronze, lake.silver)
    return (
        backlog.rows.filter(~is_withdrawn(lake))
        if backlog
        else lake.bronze.read().limit(0)
    )


def rebuild(
    lake: Lakehouse, rules: SilverRules = DEFAULT_RULES, *, now: datetime | None = None
) -> SilverCounts:
    """Recompute Silver from the full Bronze table and overwrite it."""
    if warn_if_missing(lake.bronze, "the Silver rebuild"):
        return SilverCounts()
    with lake.silver.writer() as writer:
        history = read_full_table(lake.bronze)
        return upsert_deliveries(
            lake, writer, history.rows, history.positions, rules, now=now, replace=True
        )


def upsert_deliveries(
    lake: Lakehouse,
    writer: TableWriter,
    deliveries: DataFrame,
    positions: Positions | None = None,
    rules: SilverRules = DEFAULT_RULES,
    *,
    now: datetime | None = None,
    replace: bool = False,
) -> SilverCounts:
    """Report data quality for the deliveries and upsert the valid ones into Silver.

    An existing event is replaced only by a delivery that ranks strictly higher, so the merge is
    idempotent and independent of how the deliveries are batched or ordered.
    """
    require_columns(deliveries, [*rules.required, "event_time", rules.order_by[0]])
    typed = cast_columns(deliveries, rules.types).filter(~is_withdrawn(lake))
    quality = report_quality(typed, lake.names.events, rules.required)
    events = rules.winners(typed, resolve_run_time(now))
    index = rules.index_of(lake)
    if replace or not lake.silver.exists():
        written = writer.replace(events, ["date"], positions)
        index.rebuild(written)
    else:
        with job_scratch(lake.spark), writer.rewriting(
            events.schema, positions=positions
        ) as stage:
            entries = index.lookup(typed, quality.total)
            order_by = rules.order_in(events)
            changed, written = stage_merge(
                writer, stage, events, entries, order_by, rules.count_as
            )
            stage.afterwards = lambda: index.add(changed, written)
    counts = SilverCounts(quality.total, quality.invalid, written)
    log.info(
        "Silver read %d rows, rejected %d and wrote %d",
        counts.read,
        counts.rejected,
        written,
    )
    return counts


def roll_back(
    lake: Lakehouse,
    start: datetime,
    end: datetime,
    rules: SilverRules = DEFAULT_RULES,
    *,
    now: datetime | None = None,
) -> DataFrame:
    """Roll back the loads ingested in ``[start, end)``.

    Each event whose Silver row came from these loads reverts to its latest remaining valid
    delivery, or is deleted if there is none. The rows stay in Bronze but are excluded from later
    merges and rebuilds. Returns the affected events with their ``outcome``, their
    ``withdrawn_ingested_at`` and the restored row, if any.
    """
    key = ["event_id"]
    with lake.silver.writer() as writer, scratch_folder(lake.spark) as scratch:
        withdraw_loads(lake, start, end)
        withdrawn = is_withdrawn(lake)
        affected = (
            lake.silver.read().filter(withdrawn).select(*key, "_ingested_at", "date")
        )
        affected = materialize(affected, scratch)

        dates = find_partitions_with_keys(lake.bronze, affected, key, repeats_keys=True)
        remaining = cast_columns(
            lake.bronze.read_partitions(dates), rules.types
        ).filter(~withdrawn)
        candidates = join_lookup(remaining, affected, key, "left_semi")
        restored = rules.winners(candidates, resolve_run_time(now))
        withdrawn_events = affected.selectExpr(
            *key, "_ingested_at AS withdrawn_ingested_at"
        )
        changes = materialize(withdrawn_events.join(restored, key, "left"))

        is_restored = F.col("_silver_processed_at").isNotNull()
        incoming = changes.filter(is_restored).select(*map(quoted, restored.columns))
        delete_and_insert(writer, affected, incoming, key)
    return changes.withColumn(
        "outcome", F.when(is_restored, "restored").otherwise("deleted")
    )
