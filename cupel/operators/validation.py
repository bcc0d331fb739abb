"""Required-field validation and the related data quality metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cupel.events import REQUIRED_COLUMNS
from cupel.functions.columns import (
    all_of,
    concat_matching_names,
    quoted,
    require_columns,
)
from cupel.functions.numbers import percent_valid

# Emits one JSON object per message so that a log collector can parse it.
quality_log = logging.getLogger("cupel.quality")


def is_valid(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Check that all required columns are non-null. Empty strings and NaN are valid."""
    return all_of(F.col(quoted(name)).isNotNull() for name in required)


def filter_valid_rows(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the rows with no nulls in the required columns."""
    require_columns(df, required)
    return df.filter(is_valid(required))


def filter_invalid_rows(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return the invalid rows, adding ``missing_fields`` to list their null required columns."""
    require_columns(df, required)
    missing_fields = concat_matching_names(
        {name: F.col(quoted(name)).isNull() for name in required}
    )
    return df.filter(~is_valid(required)).withColumn("missing_fields", missing_fields)


def compute_quality_metrics(
    df: DataFrame,
    table_name: str,
    required: Sequence[str] = REQUIRED_COLUMNS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Compute total and invalid row counts and percent valid, optionally grouped by ``per``."""
    require_columns(df, required)
    total_count = F.count("*")
    invalid_count = F.count_if(~is_valid(required))
    return df.groupBy(*per).agg(
        F.lit("data_quality").alias("metric"),
        F.lit(table_name).alias("table_name"),
        total_count.alias("total"),
        invalid_count.alias("invalid"),
        percent_valid(total_count, invalid_count).alias("pct_valid"),
    )


def log_quality_metrics(metrics_row: Row) -> None:
    """Log one row from ``compute_quality_metrics`` as a JSON line."""
    metrics = {name: metrics_row[name] for name in ("total", "invalid", "pct_valid")}
    quality_log.info(
        json.dumps(
            {"metric": metrics_row.metric, "table": metrics_row.table_name, **metrics}
        )
    )


def report_quality(
    df: DataFrame, table_name: str, required: Sequence[str] = REQUIRED_COLUMNS
) -> Row:
    """Compute, log and return the data quality metrics for ``df``.

    This runs a separate scan of just the required columns. Metrics observed before the
    deduplication shuffle would double-count rows recomputed after an executor is lost.
    """
    metrics_row = compute_quality_metrics(df, table_name, required).first()
    log_quality_metrics(metrics_row)
    return metrics_row
