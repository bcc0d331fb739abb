"""Strict type conversion of raw values. Invalid values become null and never fail a job.

Spark's built-in casts are too permissive for dirty feeds: they accept ``2024`` or ``10:11`` as a
timestamp and ``NaN`` or ``1d`` as a number. Strings must therefore match a regex before casting.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_ISO_TIME = rf"^\s*{_DATE}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?{_OFFSET}?)?)?\s*$"
_ISO_MINUTES_WITH_OFFSET = rf"^\s*({_DATE}[T ]\d\d:\d\d)({_OFFSET})\s*$"
_WHOLE_NUMBER = r"^\s*[+-]?\d+\s*$"
_PLAIN_NUMBER = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)\s*$"
_NUMBER = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*$"

TIME_TYPES = (TimestampType, TimestampNTZType, DateType)
NESTED_TYPES = (StructType, ArrayType, MapType)


def parse_data_types(type_names: Mapping[str, str]) -> dict[str, DataType]:
    """Parse each column's DDL type name into a Spark data type."""
    return {
        column: DataType.fromDDL(type_name) for column, type_name in type_names.items()
    }


def has_text(line: Column) -> Column:
    """Return false if the line is empty or contains only whitespace."""
    return line.rlike(r"\S")


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset. Defaults to UTC."""
    with_seconds = F.regexp_replace(text, _ISO_MINUTES_WITH_OFFSET, "$1:00$2")
    return (
        F.when(text.rlike(_ISO_TIME), text)
        .when(text.rlike(_ISO_MINUTES_WITH_OFFSET), with_seconds)
        .try_cast("timestamp")
    )


def parse_fallback_timestamps(text: Column) -> dict[str, Column]:
    """Parse producers' non-ISO timestamp formats, keyed by format name. At most one is non-null."""
    seconds = F.when(text.rlike(r"^\s*\d{10}\s*$"), text).try_cast("bigint")
    millis = F.when(text.rlike(r"^\s*\d{13}\s*$"), text).try_cast("bigint")
    day_first = r"^\s*(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\s*$"
    iso_text = F.when(
        text.rlike(day_first), F.regexp_replace(text, day_first, "$3-$2-$1 $4")
    )
    return {
        "epoch_seconds": F.timestamp_seconds(seconds),
        "epoch_millis": F.timestamp_millis(millis),
        "day_first": parse_iso_timestamp(iso_text),
    }


def parse_text(text: Column, target_type: DataType) -> Column:
    """Parse a string column as ``target_type``, ignoring surrounding whitespace."""
    if isinstance(target_type, StringType):
        return text
    if isinstance(target_type, TIME_TYPES):
        return parse_iso_timestamp(text).cast(target_type)
    if isinstance(target_type, IntegralType):
        return F.when(text.rlike(_WHOLE_NUMBER), text).try_cast(target_type)
    if isinstance(target_type, DecimalType):
        return _sanitize_decimal_text(text).try_cast(target_type)
    if isinstance(target_type, FractionalType):
        return F.when(text.rlike(_NUMBER), text).try_cast(target_type)
    if isinstance(target_type, NESTED_TYPES):
        return F.try_parse_json(text).try_cast(target_type)
    return text.try_cast(target_type)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a value from ``source_type`` to ``target_type``; decimals are rounded half up."""
    if source_type == target_type:
        return value
    if isinstance(source_type, NumericType) and isinstance(target_type, IntegralType):
        return F.when(value % 1 == 0, value).try_cast(target_type)
    for type_family in (NumericType, TIME_TYPES, NESTED_TYPES):
        if isinstance(source_type, type_family) and isinstance(
            target_type, type_family
        ):
            return value.try_cast(target_type)
    text = (
        F.to_json(value)
        if isinstance(source_type, NESTED_TYPES)
        else value.cast("string")
    )
    return parse_text(text, target_type)


def _sanitize_decimal_text(text: Column) -> Column:
    # A decimal cast expands the exponent digit by digit, so 1e-999999999 would stall its task.
    magnitude = F.abs(F.when(text.rlike(_NUMBER), text).try_cast("double"))
    return (
        F.when(text.rlike(_PLAIN_NUMBER), text)
        .when(magnitude < 1e-40, "0")
        .when(magnitude < 1e40, text)
    )
