"""Deduplication to one complete row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from cupel.events import DELIVERY_COLUMNS, DELIVERY_ORDER
from cupel.functions.columns import pack_columns, quoted, require_columns
from cupel.operators.validation import filter_valid_rows


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_col: str | None = None,
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key; nulls sort lowest, null keys are kept.

    Ties are broken by the remaining columns, so the result is deterministic regardless of row
    order or task retries. If ``count_col`` is set, that column holds the key's input row count.

    Uses an aggregation instead of a window, so each input partition shuffles only one row per
    key, even for hot keys. Select the columns you need first, since all of them are shuffled.
    """
    require_columns(df, [*keys, *order_by])
    value_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    count_exprs = [F.count("*").alias(count_col)] if count_col else []
    grouped_df = df.groupBy(*map(quoted, keys)).agg(
        _max_row_by(df, value_cols).alias("_row"), *count_exprs
    )
    output_cols = [
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    ]
    return grouped_df.selectExpr(*output_cols, *([count_col] if count_col else []))


def get_latest_valid_events(deliveries_df: DataFrame) -> DataFrame:
    """Return the known and audit columns of each event's latest valid delivery.

    Validation runs before deduplication, so a newer invalid delivery never hides a valid one.
    """
    valid_df = filter_valid_rows(deliveries_df).select(*DELIVERY_COLUMNS)
    return get_latest_per_key(valid_df, ["event_id"], DELIVERY_ORDER)


def outranks(left: str, right: str, order_by: Sequence[str] = DELIVERY_ORDER) -> Column:
    """Check whether row ``left`` sorts strictly after ``right``; each names an alias or struct."""
    left_sort_key, right_sort_key = (
        F.struct(*[f"{side}.{quoted(name)}" for name in order_by])
        for side in (left, right)
    )
    return left_sort_key > right_sort_key


def _max_row_by(df: DataFrame, columns: Sequence[str]) -> Column:
    unorderable_cols = {
        name for name in columns if not _is_orderable(df.schema[name].dataType)
    }
    if not unorderable_cols:
        return F.max(pack_columns(columns))
    sort_keys = [
        F.to_json(quoted(name)) if name in unorderable_cols else quoted(name)
        for name in columns
    ]
    return F.max_by(pack_columns(columns), F.struct(*sort_keys))


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)
