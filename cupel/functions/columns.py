"""Helpers for referencing and comparing columns."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cupel.errors import MissingColumnError


def quoted(name: str) -> str:
    """Quote a column name, since names in raw feeds may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str | None) -> str:
    """Format a string as an escaped SQL literal, or ``None`` as ``NULL``."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` listing any required columns missing from ``df``."""
    missing = [name for name in dict.fromkeys(columns) if name not in df.columns]
    if missing:
        raise MissingColumnError(f"missing required column: {', '.join(missing)}")


def pack_columns(columns: Iterable[str]) -> Column:
    """Pack columns into a struct for field-by-field comparison; nulls are equal and sort first."""
    return F.expr(f"struct({', '.join(map(quoted, columns))})")


def row_hash(df: DataFrame) -> Column:
    """Hash rows for even distribution. Nested columns are excluded because they may contain maps."""
    scalar_cols = [
        quoted(name)
        for name, dtype in df.dtypes
        if "<" not in dtype and dtype != "variant"
    ]
    return F.xxhash64(*scalar_cols)


def prevent_pushdown(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not recompute it.

    Predicate pushdown moves a filter below a projection by inlining the whole expression, but
    Spark cannot push a filter below a generator.
    """
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def build_join_condition(
    left: str, right: str, join_keys: Iterable[str], *, null_keys: bool = True
) -> Column:
    """Build an equi-join condition for two aliased DataFrames, null-safe if ``null_keys`` is set."""
    equality_op = "<=>" if null_keys else "="
    return F.expr(
        " AND ".join(
            f"{left}.{key} {equality_op} {right}.{key}"
            for key in map(quoted, join_keys)
        )
    )


def field_or_null(df: DataFrame, *path: str) -> Column:
    """Return a possibly nested field, or null if it is not in the schema, to handle schema drift."""
    data_type = df.schema
    for name in path:
        if name not in getattr(data_type, "names", ()):
            return F.lit(None)
        data_type = data_type[name].dataType
    return F.col(".".join(map(quoted, path)))
