"""Fuzz tests comparing the raw file readers and audits with Python's standard library parsers."""

import csv
import io
import json
from collections import Counter, defaultdict
from datetime import date
from itertools import batched, pairwise
from random import Random

import pytest

from cupel import Feed
from cupel.audits.raw_schema import inferred_schema, schema_drift
from cupel.functions.columns import quoted
from cupel.plans import bronze
from cupel.sources.raw_files import read_feed
from tests.support import parse_utc, frame, collect_sorted_rows, write_file

JSON_KEYS = [
    "a",
    "A",
    "b c",
    "é",
    "`",
    '"',
    ">",
    "x: STRING",
    "OBJECT<",
    "1",
    "\\",
    "",
    "\n",
]
JSON_SCALARS = [
    "null",
    "true",
    "0",
    "-0",
    "1.0",
    "1E5",
    "1e400",
    '""',
    '"7"',
    '"\\u00e9\\""',
]
JSON_SCALARS += [
    "9223372036854775807",
    "-9223372036854775808",
    "9223372036854775808",
    "1" * 45,
]
CSV_CELLS = [
    "",
    " ",
    "a",
    "#",
    ",",
    '"',
    "'",
    "\\",
    "\t",
    "é",
    "😀",
    " ",
    "\\N",
    "null",
    ";",
]
JSON_TYPE_NAMES = {
    bool: "boolean",
    int: "integer",
    float: "fraction",
    str: "string",
    list: "array",
}


def generate_json_value(rng, depth):
    sample = rng.random() if depth else 1
    if sample < 0.15:
        return generate_json_object(rng, depth - 1)
    if sample < 0.25:
        return f"[{', '.join(generate_json_value(rng, depth - 1) for _ in range(rng.randrange(3)))}]"
    return rng.choice(JSON_SCALARS)


def generate_json_object(rng, depth=3):
    keys = rng.choices(JSON_KEYS, k=rng.randrange(4))
    separator = rng.choice([":", ": ", " : "])
    return f"{{{','.join(json.dumps(key) + separator + generate_json_value(rng, depth) for key in keys)}}}"


def iter_field_paths(record, prefix=""):
    for key, value in record.items():
        yield prefix + key, value
        if isinstance(value, dict):
            yield from iter_field_paths(value, f"{prefix}{key}.")


def infer_type(values):
    value_types = {type(value) for value in values}
    if value_types == {int} and all(-(2**63) <= value < 2**63 for value in values):
        return "bigint"
    spark_to_python_types = {
        "double": {int, float},
        "boolean": {bool},
        "struct": {dict},
        "array": {list},
    }
    return next(
        (
            spark_type
            for spark_type, allowed in spark_to_python_types.items()
            if value_types and value_types <= allowed
        ),
        "string",
    )


@pytest.fixture(params=range(4))
def dated_lines(request):
    rng = Random(request.param)
    days = [parse_utc(f"2024-01-{day:02}") for day in range(1, 30, 2)]
    return [(rng.choice(days), generate_json_object(rng)) for _ in range(600)]


def test_inferred_schema(spark, dated_lines):
    values_by_path = defaultdict(list)
    for _, line in dated_lines:
        for path, value in iter_field_paths(json.loads(line)):
            values_by_path[path].append(value)
    expected = [
        (
            path,
            infer_type([v for v in values if v is not None]),
            len(values),
            values.count(None),
        )
        for path, values in values_by_path.items()
    ]
    lines_df = frame(spark, "delivered_at timestamp, raw_line string", *dated_lines)
    assert collect_sorted_rows(inferred_schema(lines_df)) == sorted(expected)


def test_schema_drift(spark, dated_lines):
    field_counts_by_day = defaultdict(Counter, {date.min: Counter()})
    for delivered_at, line in dated_lines:
        fields = [
            (key, value) for key, value in json.loads(line).items() if value is not None
        ]
        field_counts_by_day[delivered_at.date()].update(
            (key, JSON_TYPE_NAMES.get(type(v), "object")) for key, v in fields
        )
    expected = [
        (day, *typed_field, change, count)
        for previous_day, day in pairwise(sorted(field_counts_by_day))
        for change, present_on, absent_on in (
            ("appeared", day, previous_day),
            ("vanished", previous_day, day),
        )
        for typed_field, count in field_counts_by_day[present_on].items()
        if typed_field not in field_counts_by_day[absent_on]
    ]
    lines_df = frame(spark, "delivered_at timestamp, raw_line string", *dated_lines)
    assert collect_sorted_rows(schema_drift(lines_df)) == sorted(expected)


def test_every_json_value_is_stored(spark, lake, landing, dated_lines):
    lines = [line for _, line in dated_lines]
    for batch_index, batch in enumerate((lines[:8], lines[8:16], lines[16:])):
        write_file(landing, f"{batch_index}.json", *batch)
        bronze.ingest(lake, Feed(str(landing), tolerant=True))
    values = [value for line in lines for value in json.loads(line).values()]
    bronze_rows = collect_sorted_rows(
        lake.bronze.read().drop("_ingested_at", "_source_file", "load_id")
    )
    non_null_count = sum(cell is not None for row in bronze_rows for cell in row)
    assert non_null_count == len(values) - values.count(None)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_values_round_trip(spark, landing, quoting):
    rng = Random(0)
    header = ["event_id", "event_type", 'a, "b"']
    buffer = io.StringIO()
    cells = ("".join(rng.choices(CSV_CELLS, k=rng.randrange(4))) for _ in range(6000))
    rows = [*batched(cells, 3), header, ["", "", ""]]
    csv.writer(buffer, quoting=quoting).writerows([header, *rows])
    (landing / "a.csv").write_text(buffer.getvalue(), encoding="utf-8-sig")
    parsed_df = read_feed(spark, Feed(str(landing), "csv")).select(*map(quoted, header))
    assert Counter(collect_sorted_rows(parsed_df)) == Counter(
        tuple(cell or None for cell in row) for row in rows
    )
