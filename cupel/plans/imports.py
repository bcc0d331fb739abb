"""Import tables from a legacy system to bootstrap the pipeline.

An imported Silver or Gold table is not derived from its upstream layer, so its checkpoint is reset
and the next run of its job reprocesses that layer in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cupel.events import AUDIT_COLUMNS
from cupel.functions.columns import require_columns
from cupel.lakehouse import Lakehouse
from cupel.operators.enrich import with_date
from cupel.plans import bronze, gold
from cupel.plans.silver import DEFAULT_RULES, SilverRules
from cupel.sinks.table import Table


def import_bronze(lake: Lakehouse, deliveries: DataFrame) -> int:
    """Append historical records with their audit columns as a one-time load. Reruns are no-ops."""
    require_columns(deliveries, AUDIT_COLUMNS)
    with lake.bronze.writer() as writer:
        if lake.bronze.position("import"):
            return 0
        return bronze.store_load(writer, with_date(deliveries), "import", 1)


def import_silver(
    lake: Lakehouse, events: DataFrame, rules: SilverRules = DEFAULT_RULES
) -> int:
    """Overwrite Silver with events that are already validated and deduplicated."""
    require_columns(events, AUDIT_COLUMNS)
    with lake.silver.writer() as writer:
        rows_written = writer.replace(
            with_date(events), ["date"], {lake.bronze.name: 0}
        )
        rules.index_of(lake).rebuild(rows_written)
    return rows_written


def import_gold(lake: Lakehouse, summary: DataFrame) -> int:
    """Overwrite Gold with an existing daily summary, without transforming it."""
    with lake.gold.writer() as writer:
        return writer.replace(summary, gold.PARTITION_BY, {lake.silver.name: 0})


def overwrite_partitioned_by_date(events: DataFrame, table: Table) -> int:
    """Overwrite the entire table with ``events``, partitioned by event date."""
    with table.writer() as writer:
        return writer.replace(with_date(events), ["date"])
