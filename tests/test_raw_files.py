"""Tests for reading JSON, CSV and Parquet feeds. The malformed lines are synthetic."""

from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from cupel import Feed
from cupel.audits.raw_schema import inferred_schema
from cupel.sources.raw_files import read_feed
from cupel.sources.text_files import read_archive
from tests.support import (
    frame,
    overridden,
    get_physical_plan,
    collect_sorted_rows,
    write_file,
)


def test_reads_directories_recursively_and_records_source_file(spark, landing, caplog):
    file_names = ["a.json", "x/day=1/b é+%20.json"]
    for file_name in [*file_names, "x/_uploading.json"]:
        write_file(landing, file_name, '{"event_id": "e"}')
    assert collect_sorted_rows(
        read_feed(spark, Feed(str(landing))), "_source_file"
    ) == [(name,) for name in file_names]
    assert "_uploading.json" in caplog.text


def test_each_non_blank_json_line_produces_exactly_one_row(spark, landing):
    malformed_lines = [
        '[{"event_id": "a"}, {}]',
        '{"event_id": "b"} {}',
        '{"event_id": "c"},1',
        "{'a': 1}",
    ]
    write_file(
        landing,
        "a.json",
        "",
        " \t",
        *malformed_lines,
        '{"event_id": "old", "event_id": "new"}',
    )
    assert collect_sorted_rows(read_feed(spark, Feed(str(landing))), "event_id") == [
        (None,)
    ] * 4 + [("new",)]


def test_invalid_json_value_nulls_only_its_field_and_amounts_keep_precision(
    spark, landing
):
    write_file(
        landing,
        "a.json",
        '{"event_id": "a", "user_id": "guest", "amount": 1234567890123456.785}',
        '{"event_id": "b", "user_id": "12", "amount": "12,50"}',
    )
    assert collect_sorted_rows(
        read_feed(spark, Feed(str(landing))), "event_id", "user_id", "amount"
    ) == [
        ("a", None, Decimal("1234567890123456.79")),
        ("b", 12, None),
    ]


def test_json_types_are_inferred_from_all_lines(spark, landing):
    write_file(
        landing, "a.json", '{"n": 1, "mixed": 1, "app": {"a": true}, "tags": []}'
    )
    write_file(
        landing, "b.json", '{"n": 1.5, "mixed": "x", "app": {"b": 2}, "tags": ["t"]}'
    )
    column_types = dict(read_feed(spark, Feed(str(landing))).dtypes)
    assert [column_types[name] for name in ("n", "mixed", "app", "tags")] == [
        "double",
        "string",
        "struct<a:boolean,b:bigint>",
        "array<string>",
    ]


def test_json_lines_are_delimited_only_by_line_feed(spark, landing):
    (landing / "a.json").write_bytes(b'{"event_id":\r"a"}\r\n\r\nbroken\r\n')
    rows = collect_sorted_rows(
        read_feed(spark, Feed(str(landing))), "event_id", "_unparsed_line"
    )
    assert rows == [(None, "broken"), ("a", None)]


def test_struct_type_is_preserved_despite_mismatched_values(spark, landing):
    write_file(
        landing, "a.json", '{"app": {"locale": "ja"}}', '{"app": "web"}', '{"app": [1]}'
    )
    rows = collect_sorted_rows(
        read_feed(spark, Feed(str(landing))), "app.locale", "app_as_text"
    )
    assert rows == [(None, "[1]"), (None, "web"), ("ja", None)]


def test_numbers_in_text_fields_keep_original_formatting(spark, landing):
    write_file(
        landing,
        "a.json",
        r'{"note": "5 \" 6", "event_id": 1.50, "coupon": 10, "price": 10}',
        '{"event_id": -1E5, "app": {"coupon": 7}, "coupon": 2.50, "price": 2.50}',
    )
    df = read_feed(spark, Feed(str(landing), text_fields=["coupon", "absent"]))
    assert "absent" not in df.columns
    assert collect_sorted_rows(df, "event_id", "coupon", "price", "note") == [
        ("-1E5", "2.50", 2.5, None),
        ("1.50", "10", 10.0, '5 " 6'),
    ]


def test_column_name_collisions_do_not_drop_fields(spark, landing):
    write_file(landing, "a.json", '{"date": 1, "kind": 2, "Kind": 3, "a.b `c`": 4}')
    [row] = read_feed(spark, Feed(str(landing))).collect()
    assert (row.raw_date, row.kind, row["a.b `c`"]) == (1, 2, 4) and 3 in tuple(row)


def test_each_csv_file_is_parsed_with_its_own_header(spark, landing):
    write_file(
        landing, "a.csv", "event_id,note", 'a," x, ""y"" "', "", "b", "c,z,surplus"
    )
    write_file(landing, "b/b.csv", '"note",currency,event_id', ",EUR,d")
    write_file(landing, "c.csv", "event_id,unused")
    df = read_feed(spark, Feed(str(landing), "csv"))
    assert collect_sorted_rows(df, "event_id", "note", "currency", "unused") == [
        ("a", ' x, "y" ', None, None),
        ("b", None, None, None),
        ("c", "z", None, None),
        ("d", None, "EUR", None),
    ]


def test_csv_read_uses_one_scan_per_distinct_header_and_no_shuffle(spark, landing):
    for file_name, header in {
        "a[1]": "event_id,n",
        "b é%20": "n,event_id",
        "c": "event_id,n",
    }.items():
        write_file(landing, file_name, header, "1,2")
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        df = read_feed(spark, Feed(str(landing), "csv"))
        plan = get_physical_plan(df)
    assert (
        plan.count(") Scan csv") == 2 and "Exchange" not in plan and "Join" not in plan
    )
    assert collect_sorted_rows(df, "event_id", "n") == [("1", 2), ("1", 2), ("2", 1)]


def test_csv_header_is_skipped_only_in_first_split(spark, landing):
    write_file(landing, "a.csv", "n,event_id", *[f"{n},e{n}" for n in range(500)])
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        rows = collect_sorted_rows(
            read_feed(spark, Feed(str(landing), "csv")), "n", "event_id"
        )
    assert rows == [(n, f"e{n}") for n in range(500)]


def test_type_overrides_take_precedence_over_inference(spark, landing):
    write_file(
        landing, "a.csv", "code,count,share,flag", "007,007,1,true", "7,8,0.5,FALSE"
    )
    df = read_feed(spark, Feed(str(landing), "csv", types={"code": "string"}))
    assert collect_sorted_rows(df, "code", "count", "share", "flag") == [
        ("007", 7, 1.0, True),
        ("7", 8, 0.5, False),
    ]


def test_merges_parquet_schemas_and_applies_column_mapping(spark, landing):
    pq.write_table(pa.table({"id": [1], "value": [1.005]}), landing / "a.parquet")
    pq.write_table(pa.table({"id": [2], "tags": [["t", None]]}), landing / "b.parquet")
    feed = Feed(str(landing), "parquet", columns={"id": "event_id", "value": "amount"})
    assert collect_sorted_rows(
        read_feed(spark, feed), "event_id", "amount", "tags"
    ) == [
        ("1", Decimal("1.01"), None),
        ("2", None, ["t", None]),
    ]


def test_tolerant_mode_resolves_type_drift_across_parquet_files(spark, landing):
    for file_name, amount, code in (("a", 7, 1), ("b", 2.675, "x"), ("c", "n/a", 2.5)):
        pq.write_table(
            pa.table({"amount": [amount], "code": [code]}), landing / file_name
        )
    df = read_feed(spark, Feed(str(landing), "parquet", tolerant=True))
    assert collect_sorted_rows(df, "_source_file", "amount", "code") == [
        ("a", Decimal("7.00"), "1"),
        ("b", Decimal("2.68"), "x"),
        ("c", None, "2.5"),
    ]


def test_line_numbers_are_preserved_across_splits(spark, landing):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 400)]
    for file_name in ("a", "b"):
        write_file(landing, file_name, *lines)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 700}):
        archive_df = read_archive(spark, str(landing))
    expected = [
        (file_name, n, line)
        for file_name in ("a", "b")
        for n, line in enumerate(lines, 1)
    ]
    assert (
        collect_sorted_rows(archive_df, "source_file", "line_no", "raw_line")
        == expected
    )


def test_schema_inference_recurses_into_objects_but_not_arrays(spark):
    lines_df = frame(
        spark,
        "raw_line string",
        (
            '{"a": {"b": {"c d": 1}}, "list": [{"x": 1}], "big": 9223372036854775808, "A": null}',
        ),
        ('{"a": {"b": 1, "b": {"c d": null}}, "big": 1, "e>": {}}',),
    )
    assert collect_sorted_rows(inferred_schema(lines_df)) == [
        ("A", "string", 1, 1),
        ("a", "struct", 2, 0),
        ("a.b", "struct", 2, 0),
        ("a.b.c d", "bigint", 2, 1),
        ("big", "double", 2, 0),
        ("e>", "struct", 1, 0),
        ("list", "array", 1, 0),
    ]
