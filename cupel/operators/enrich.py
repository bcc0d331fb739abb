"""Type casting and derived columns for the medallion layers."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cupel.events import UNPARSED_TIME
from cupel.functions.columns import concat_matching_names, quoted, require_columns
from cupel.functions.conversion import convert, parse_data_types
from cupel.functions.periods import instant


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], failures_col: str | None = None
) -> DataFrame:
    """Cast columns to the given SQL types; values that fail to cast become null.

    If ``failures_col`` is set, that column lists the columns whose cast failed in each row.
    """
    require_columns(df, column_types)
    cast_exprs = {
        name: convert(F.col(quoted(name)), df.schema[name].dataType, data_type)
        for name, data_type in parse_data_types(column_types).items()
    }
    if not failures_col:
        return df.withColumns(cast_exprs)
    was_not_null = F.array(*[F.col(quoted(name)).isNotNull() for name in column_types])
    cast_failed = {
        name: F.col(failures_col)[index] & F.col(quoted(name)).isNull()
        for index, name in enumerate(column_types)
    }
    typed_df = df.withColumns({**cast_exprs, failures_col: was_not_null})
    return typed_df.withColumn(failures_col, concat_matching_names(cast_failed))


def with_date(events_df: DataFrame) -> DataFrame:
    """Derive ``date``, the Bronze and Silver partition column, from ``event_time``."""
    return events_df.withColumn("date", F.to_date("event_time"))


def with_audit_timestamp(
    df: DataFrame, column: str, run_timestamp: datetime
) -> DataFrame:
    """Add an audit column with the run timestamp."""
    return df.withColumn(column, instant(run_timestamp))


def to_bronze(raw_df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Add ``_ingested_at`` to raw records; if ``event_time`` exists, parse it and add ``date``."""
    require_columns(raw_df, ["_source_file"])
    data_cols = [quoted(name) for name in raw_df.columns if name != "_source_file"]
    bronze_df = raw_df.select(
        *data_cols, instant(ingested_at).alias("_ingested_at"), "_source_file"
    )
    return (
        parse_event_time(bronze_df) if "event_time" in bronze_df.columns else bronze_df
    )


def parse_event_time(df: DataFrame) -> DataFrame:
    """Cast ``event_time`` to a timestamp, keep unparseable values as text, and derive ``date``."""
    event_time = F.col("event_time")
    raw_text = convert(event_time, df.schema["event_time"].dataType, StringType())
    typed_df = cast_columns(
        df.withColumn(UNPARSED_TIME, raw_text), {"event_time": "timestamp"}
    )
    return with_date(
        typed_df.withColumn(
            UNPARSED_TIME, F.when(event_time.isNull(), F.col(UNPARSED_TIME))
        )
    )
