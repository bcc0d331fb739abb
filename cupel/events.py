"""The event schema, the metadata columns added by the layers, and the deduplication order."""

from datetime import date

# Core fields used by the pipeline. All other feed fields are passed through unchanged.
EVENT_COLUMN_TYPES = {
    "event_id": "string",
    "event_time": "timestamp",
    "user_id": "bigint",
    "event_type": "string",
    "amount": "decimal(18,2)",
}
EVENT_COLUMNS = tuple(EVENT_COLUMN_TYPES)

# Event columns that a correction can update.
EVENT_VALUE_COLUMNS = ("event_time", "user_id", "event_type", "amount")

AUDIT_COLUMNS = ("_ingested_at", "_source_file")
DELIVERY_COLUMNS = (*EVENT_COLUMNS, *AUDIT_COLUMNS)

# Identifies the load that wrote a row in append-mode tables.
LOAD_ID = "load_id"

# Position key for the high-water mark of a table's own writes whose loads may have been compacted.
COMPACTED_LOAD_ID = "folded.loads"

# Bronze columns that retain unparseable text for inspection and repair. Usually null.
UNPARSED_TIME = "_unparsed_time"
UNPARSED_LINE = "_unparsed_line"

# Suffix for fallback string columns holding values that do not fit the original column's type.
AS_TEXT = "_as_text"

REQUIRED_COLUMNS = ("event_id", "event_time")

# Deduplication keeps each event's highest delivery in this sort order. All rows in a run share one
# ingest time, so the other columns are tiebreakers that make the result independent of row order.
DELIVERY_ORDER = (
    "_ingested_at",
    "event_time",
    "_source_file",
    "amount",
    "user_id",
    "event_type",
)

PAYMENT_TYPES = ("purchase", "subscription")
REVENUE_TYPES = ("purchase", "refund", "subscription")

# Default start date for the staging view, and therefore for the revenue mart.
START_DATE = date(2024, 1, 1)
