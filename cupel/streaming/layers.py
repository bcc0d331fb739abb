"""Streaming updates to Bronze, Silver, Gold and the mart, reusing the batch job logic.

Each function starts and returns a query; calling it again after a stop resumes that query.
Results are independent of row arrival order and micro-batch boundaries.
See ``start_foreach_batch`` for the ``every`` parameter.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cupel.events import EVENT_COLUMN_TYPES, START_DATE
from cupel.functions.conversion import parse_data_types, has_text
from cupel.functions.periods import resolve_run_time
from cupel.lakehouse import Lakehouse
from cupel.operators.enrich import to_bronze
from cupel.plans import bronze, gold, marts, silver
from cupel.plans.silver import DEFAULT_RULES, MESSAGE_RULES, SilverRules
from cupel.sinks.writer import TableWriter
from cupel.sources.json_lines import parse_with_schema
from cupel.streaming.batches import start_foreach_batch


def lines_to_bronze(
    lake: Lakehouse,
    lines: DataFrame,
    fields: Mapping[str, str] = EVENT_COLUMN_TYPES,
    every: str | None = None,
) -> StreamingQuery:
    """Append a stream of raw JSON lines to Bronze, with the declared ``fields`` as columns.

    Undeclared fields go into the ``other_fields`` map, so schema drift neither fails the stream
    nor loses data.
    """
    non_blank_df = _rename_source_file_column(lines).filter(has_text(F.col("raw_line")))
    records_df = parse_with_schema(
        non_blank_df, parse_data_types({**fields, "event_time": "string"})
    )
    return _start_bronze_append(lake, records_df, "line_stream", every=every)


def stream_deliveries_to_silver(
    lake: Lakehouse,
    deliveries: DataFrame,
    rules: SilverRules = DEFAULT_RULES,
    *,
    refresh_gold: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Validate a stream of Bronze rows and upsert it into Silver.

    If ``refresh_gold`` is set, the affected Gold dates are recomputed after each micro-batch,
    which retracts any values superseded by corrections.
    """

    def upsert_batch(
        writer: TableWriter, batch_df: DataFrame, batch_number: int
    ) -> None:
        silver.upsert_deliveries(
            lake, writer, batch_df, {"stream": batch_number}, rules
        )

    after_batch = (lambda: gold.refresh(lake)) if refresh_gold else None
    return start_foreach_batch(
        deliveries, lake.silver, "stream", upsert_batch, then=after_batch, every=every
    )


def messages_to_mart(
    lake: Lakehouse,
    messages: DataFrame,
    start_date: date = START_DATE,
    every: str | None = None,
) -> StreamingQuery:
    """Process each micro-batch of raw messages through Bronze, Silver, Gold and the revenue mart."""

    def refresh_downstream() -> None:
        silver.transform(lake, MESSAGE_RULES)
        gold.refresh(lake)
        marts.build_revenue_mart(lake, start_date)

    records_df = _rename_source_file_column(messages)
    return _start_bronze_append(
        lake, records_df, "message_stream", then=refresh_downstream, every=every
    )


def _start_bronze_append(
    lake: Lakehouse, records_df: DataFrame, source: str, **options
) -> StreamingQuery:
    def append_batch(
        writer: TableWriter, batch_df: DataFrame, batch_number: int
    ) -> None:
        bronze.store_load(
            writer, to_bronze(batch_df, resolve_run_time()), source, batch_number
        )

    return start_foreach_batch(records_df, lake.bronze, source, append_batch, **options)


def _rename_source_file_column(stream: DataFrame) -> DataFrame:
    return stream.withColumnRenamed("source_file", "_source_file")
