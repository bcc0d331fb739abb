"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import json
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel import Lakehouse
from cupel.operators.enrich import with_date
from cupel.plans.bronze import store_load
from cupel.sinks.table import Table

EVENT_SCHEMA = (
    "event_id string, event_time timestamp, user_id bigint, event_type string, "
    "amount decimal(18,2), parent_event_id string, device_id string, "
    "_ingested_at timestamp, _source_file string"
)


def parse_utc(text: str | None) -> datetime | None:
    """Parse an ISO 8601 string as a UTC datetime."""
    return text and datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_event(
    event_id,
    time="2024-01-05 10:00",
    user=1,
    kind="purchase",
    amount=None,
    parent=None,
    device=None,
    ingested="2024-02-01",
    source_file="a.json",
) -> tuple:
    """Build a row matching ``EVENT_SCHEMA``."""
    decimal_amount = None if amount is None else Decimal(str(amount))
    return (
        event_id,
        parse_utc(time),
        user,
        kind,
        decimal_amount,
        parent,
        device,
        parse_utc(ingested),
        source_file,
    )


def frame(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def events(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a DataFrame from ``make_event`` rows."""
    return frame(spark, EVENT_SCHEMA, *rows)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given SQL expressions (all columns by default) as sorted tuples."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    return _to_sorted_rows(table)


def get_table_path(table: Table) -> Path:
    """Return the table's local filesystem path."""
    return Path(table.location.removeprefix("file:"))


def files_of(table: Table) -> set[str]:
    """Return the table's data file paths, relative to its root directory."""
    root = get_table_path(table)
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


def store(table: Table, df: DataFrame, *partition_by: str) -> Table:
    """Overwrite the table with ``df`` and return the table."""
    with table.writer() as writer:
        writer.replace(df, partition_by)
    return table


def append_to_bronze(lake: Lakehouse, *rows: tuple) -> None:
    """Append ``make_event`` rows to Bronze as a single load."""
    with lake.bronze.writer() as writer:
        load_number = lake.bronze.position("test") + 1
        store_load(writer, with_date(events(lake.spark, *rows)), "test", load_number)


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


@contextmanager
def crashing(
    owner: object, method: str, error: type[Exception] = InjectedFailure
) -> Iterator[None]:
    """Inject a failure into a method of ``owner`` and assert that the block raises ``error``."""
    with patch.object(owner, method, side_effect=InjectedFailure), pytest.raises(error):
        yield


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override the session config for actions run inside the block and restore it on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def json_event(
    event_id, time="2024-01-05 10:00", kind="purchase", amount=1, **fields
) -> str:
    """Serialize a raw event as a JSON line."""
    base_fields = {
        "event_id": event_id,
        "event_time": time,
        "event_type": kind,
        "amount": amount,
    }
    return json.dumps({"user_id": 1, **base_fields, **fields})


def write_file(directory: Path, name: str, *lines: str) -> Path:
    """Write lines to a text file, creating parent directories as needed."""
    path = directory / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    df: DataFrame, statement: str, data_dir: str, timestamp_column: str | None = None
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result.

    If given, ``timestamp_column`` is excluded from the comparison and must hold the same
    non-null value in every row.
    """
    actual, expected = df.toArrow(), run_sql(statement, data_dir)
    if timestamp_column:
        assert (
            actual[timestamp_column].null_count == 0
            and len(actual[timestamp_column].unique()) <= 1
        )
        actual = actual.drop_columns([timestamp_column])
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert list(actual_row) == approx_row


def assert_data_skipping(pdf: pd.DataFrame, columns: list[str]) -> None:
    """Assert that ``data_file`` row counts are balanced and each column allows min/max skipping."""
    row_counts = pdf.data_file.value_counts()
    assert len(row_counts) >= 8 and row_counts.max() <= len(pdf) / 3
    for column in columns:
        non_null_pdf = pdf.dropna(subset=column)
        ranges = (
            non_null_pdf.groupby("data_file")[column]
            .agg(["min", "max"])
            .itertuples(index=False)
        )
        assert sum(
            non_null_pdf[column].between(*bounds).mean() for bounds in ranges
        ) <= 0.6 * len(row_counts)


def _to_sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (v is not None, repr(v) if isinstance(v, dict | list) else v) for v in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in table.columns), strict=True),
        key=sort_key,
    )
