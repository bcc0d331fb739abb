"""Tests for strict casting of raw values. The malformed strings are synthetic test data."""

from decimal import Decimal

import pytest

from cupel.errors import MissingColumnError
from cupel.operators.enrich import cast_columns
from tests.support import parse_utc, frame, collect_sorted_rows

TIMESTAMP_CASES = {
    "2024-01-05": parse_utc("2024-01-05"),
    "2024-01-05T10:11": parse_utc("2024-01-05 10:11"),
    "2024-01-05T10:11+01:00": parse_utc("2024-01-05 09:11"),
    "\t2024-01-05 10:11:12.345678 ": parse_utc("2024-01-05 10:11:12.345678"),
    "2025-01-01T23:30:00-05:00": parse_utc("2025-01-02 04:30"),
    "2024-01-05T10:11:12+0530": parse_utc("2024-01-05 04:41:12"),
    "2024-02-29T00:00:00Z": parse_utc("2024-02-29"),
    **dict.fromkeys(
        ["", "now", "2024", "10:11", "2025-02-30", "2024-01-05 25:00", "1705482900"]
    ),
}
INTEGER_CASES = {
    " +007 ": 7,
    "-9223372036854775808": -(2**63),
    **dict.fromkeys(["", "12.0", "1e3", "1L", "٣", "9223372036854775808", "\\N"]),
}
AMOUNT_CASES = {
    "1.005": Decimal("1.01"),
    "-1.005": Decimal("-1.01"),
    " .5": Decimal("0.50"),
    "1.5E2": Decimal(150),
    "9999999999999999.994": Decimal("9999999999999999.99"),
    "1e-999999999": Decimal(0),
    **dict.fromkeys(
        ["", "NaN", "12,50", "$3", "1d", "9999999999999999.995", "1e999999999"]
    ),
}


@pytest.mark.parametrize(
    ("target", "cases"),
    [
        ("timestamp", TIMESTAMP_CASES),
        ("bigint", INTEGER_CASES),
        ("decimal(18,2)", AMOUNT_CASES),
    ],
)
def test_strings_cast_to_target_type_or_null(spark, target, cases):
    df = frame(spark, "text string, value string", *[(text, text) for text in cases])
    assert dict(collect_sorted_rows(cast_columns(df, {"value": target}))) == cases


def test_double_to_decimal_rounds_from_shortest_representation(spark):
    df = frame(
        spark, "value double", (2.675,), (float("nan"),), (float("inf"),), (1e17,)
    )
    decimal_df = cast_columns(df, {"value": "decimal(18,2)"})
    assert collect_sorted_rows(decimal_df) == [
        (None,),
        (None,),
        (None,),
        (Decimal("2.68"),),
    ]


def test_integer_cast_returns_null_instead_of_truncating(spark):
    df = frame(spark, "value double", (2.0,), (2.5,))
    assert collect_sorted_rows(cast_columns(df, {"value": "bigint"})) == [(None,), (2,)]


def test_cast_failures_are_reported_only_for_non_null_inputs(spark):
    df = frame(spark, "a string, b string", ("1", None), ("x", "y"))
    typed_df = cast_columns(df, {"a": "int", "b": "int"}, "failed")
    assert collect_sorted_rows(typed_df) == [(None, None, "a,b"), (1, None, "")]


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="amount"):
        cast_columns(spark.range(1), {"amount": "double"})
