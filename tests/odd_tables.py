"""Small synthetic test tables covering nulls, ties, duplicates and boundary values."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import parse_utc

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
COLUMN_TYPES = {
    "event_time": TIMESTAMP_TYPE,
    "user_id": pa.int64(),
    "amount": pa.decimal128(18, 2),
    "app": pa.struct({"platform": pa.string(), "app_version": pa.string()}),
    "tags": pa.list_(pa.string()),
    "total_amount": pa.decimal128(28, 2),
}

EVENT_IDS = [
    None,
    "",
    " ",
    "E1",
    "e1 ",
    "é",
    *["stuck"] * 30,
    *[f"e{number}" for number in range(60)],
]
USER_IDS = [None, -1, 0, 2**63 - 1, *[7] * 8, *range(1, 12)]
EVENT_TYPES = [
    None,
    "",
    " Refund ",
    "PURCHASE",
    "achat é",
    "error",
    *["view", "add_to_cart"] * 3,
]
EVENT_TYPES += ["purchase", "refund", "subscription"] * 4
AMOUNTS = [
    None,
    None,
    *map(Decimal, ["0", "0.01", "5", "5", "-5", "19.99", "-99999999999.99"]),
]
EVENT_DATES = [
    "1969-12-31",
    "2023-12-31",
    "2024-01-01",
    "2024-01-31",
    "2024-02-27",
    "2024-02-29",
]
EVENT_DATES += ["2024-03-01", "2024-03-02", "2024-03-14", "2024-03-20", "2030-01-01"]
TIMES_OF_DAY = [
    "00:00",
    "00:30",
    "01:00:00.000001",
    "18:30",
    "18:40",
    "18:41",
    "23:59:59.999999",
]
RUN_TIMESTAMPS = [
    "2024-02-19",
    "2024-03-01 12:00",
    "2024-03-11",
    "2024-03-15",
    "2024-03-15 00:00:00.000001",
]
RUN_TIMESTAMPS += ["2024-03-18", "2024-04-08", "2024-04-20"]
INGESTION_TIMESTAMPS = [
    "2023-12-31 23:59:59",
    "2024-01-01",
    "2024-01-20 04:00",
    "2024-02-01",
]

RAW_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024",
    "2024-02-30",
    "2024-01-05 24:00:00",
    "2024-01-05",
]
RAW_TIMESTAMPS += [
    " 2024-01-05T10:11:12.345Z ",
    "2024-01-31T23:30:00-05:00",
    "2024-01-06 10:11",
]
RAW_TIMESTAMPS += [
    "2023-12-31 10:11:12",
    "1705482900",
    "1705482900123",
    "17/01/2024 09:15",
]
RAW_TIMESTAMPS += ["31/02/2024 09:15"]
RAW_USER_IDS = [
    None,
    "",
    "7",
    " +007 ",
    "-1",
    "12.0",
    "guest",
    "\\N",
    "9223372036854775808",
]
RAW_AMOUNTS = [
    None,
    "",
    "5",
    " -1.005 ",
    ".5",
    "1.5e2",
    "12,50",
    "$3",
    "NaN",
    "1e16",
    "NULL",
]
MALFORMED_LINES = [
    "",
    "  ",
    "plain text",
    '{"event_id": "cut',
    "[1, 2]",
    "null",
    '{"a": 1} more',
]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    """Write one Parquet file per table and return the directory path."""
    rng = Random(seed)
    bronze = [_generate_bronze_event(rng) for _ in range(400)]
    messages = [_generate_message(rng) for _ in range(300)]
    legacy = [
        _generate_raw_event(rng) | {"load_day": rng.choice([None, "a"])}
        for _ in range(200)
    ]
    tables = {
        "bronze_events": _to_arrow_table(bronze + bronze[:40]),
        "silver_events": _to_arrow_table(_silver(rng)),
        "gold_event_summary": _to_arrow_table(
            [_generate_summary_row(rng) for _ in range(150)]
        ),
        "raw_events": _to_arrow_table(messages + messages[:30], text=["event_time"]),
        "legacy_events": pa.Table.from_pylist(legacy + legacy[:20]),
        "raw_json_lines": _build_archive_table(rng, "json", _generate_json_files(rng)),
        "raw_csv_lines": _build_archive_table(
            rng, "csv", [_generate_csv_lines(rng, n) for n in (0, 40, 40, 40)]
        ),
        "events": pa.Table.from_pylist([_generate_app_event(rng) for _ in range(200)]),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _to_arrow_table(rows: list[dict], text: list[str] | None = None) -> pa.Table:
    types = COLUMN_TYPES | dict.fromkeys(text or [], pa.string())
    return pa.table(
        {key: pa.array([row[key] for row in rows], types.get(key)) for key in rows[0]}
    )


def _generate_event(rng: Random) -> dict:
    return {
        "event_id": rng.choice(EVENT_IDS),
        "event_time": parse_utc(
            f"{rng.choice(EVENT_DATES)} {rng.choice(TIMES_OF_DAY)}"
        ),
        "user_id": rng.choice(USER_IDS),
        "event_type": rng.choice(EVENT_TYPES),
        "amount": rng.choice(AMOUNTS),
        "parent_event_id": rng.choice([None, "unknown", *rng.choices(EVENT_IDS, k=3)]),
        "device_id": rng.choice([None, "", "kiosk", f"d{rng.randrange(200)}"]),
        "app": rng.choice([None, {}, {"platform": "web", "app_version": "1.0"}]),
        "tags": rng.choice([None, [], [None, "a", "a"]]),
        "note": rng.choice([None, 'ミ, "quoted"', "ж" * 5000]),
    }


def _generate_bronze_event(rng: Random) -> dict:
    audit_columns = {
        "_ingested_at": parse_utc(rng.choice(RUN_TIMESTAMPS)),
        "_source_file": rng.choice("aBé"),
    }
    return (
        _generate_event(rng)
        | audit_columns
        | ({"event_time": None} if rng.random() < 0.1 else {})
    )


def _silver(rng: Random) -> list[dict]:
    ids = sorted({*EVENT_IDS} - {None, "e2", "e3"}) + [
        f"s{number}" for number in range(400)
    ]
    audit_columns = {"_silver_processed_at": parse_utc("2024-04-01")}
    return [
        _generate_bronze_event(rng)
        | _generate_event(rng)
        | {"event_id": event_id}
        | audit_columns
        for event_id in ids
    ]


def _generate_summary_row(rng: Random) -> dict:
    event = _generate_event(rng)
    return {
        "event_date": event["event_time"].date(),
        "event_type": event["event_type"],
        "event_count": rng.randrange(1, 4),
        "unique_users": rng.randrange(3),
        "total_amount": event["amount"],
        "avg_amount": rng.choice([None, 2.5]),
        "last_event_at": event["event_time"],
        "_gold_aggregated_at": parse_utc("2024-04-01"),
    }


def _generate_message(rng: Random) -> dict:
    file_index = rng.randrange(len(INGESTION_TIMESTAMPS))
    return _generate_event(rng) | {
        "event_time": rng.choice(RAW_TIMESTAMPS),
        "source_file": f"bus/day={file_index}/part {file_index}.parquet",
        "delivered_at": parse_utc(INGESTION_TIMESTAMPS[file_index])
        + timedelta(seconds=rng.randrange(2)),
    }


def _generate_raw_event(rng: Random) -> dict:
    return {
        "event_id": rng.choice(EVENT_IDS),
        "event_time": rng.choice(RAW_TIMESTAMPS),
        "user_id": rng.choice(RAW_USER_IDS),
        "event_type": rng.choice(EVENT_TYPES),
        "amount": rng.choice(RAW_AMOUNTS),
    }


def _generate_app_event(rng: Random) -> dict:
    event = _generate_event(rng)
    return {
        "event_id": rng.randrange(80),
        "ts": rng.choice([None, *[event["event_time"].replace(tzinfo=None)] * 9]),
        "user_id": event["user_id"],
        "event_type": event["event_type"],
        "value": rng.choice(
            [None, 1.005, 2.675, -0.125, 1e17, float("nan"), float("inf")]
        ),
        "props": "{}",
    }


def _generate_json_line(rng: Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_LINES)
    optional_fields = {
        "user_id": rng.choice(USER_IDS),
        "amount": rng.choice([3, 2.25, True, [1]]),
        "quantity": rng.choice([None, 1, 2.5, "3", "many"]),
        "app": {"platform": "web", "locale": rng.choice([None, "ja"])},
        "tags": [{"name": "a"}],
        "currency": "EUR",
        "channel": None,
    }
    fields = _generate_raw_event(rng) | dict(
        rng.sample(sorted(optional_fields.items()), 3)
    )
    return json.dumps(dict(rng.sample(list(fields.items()), len(fields) - 1)))


def _generate_json_files(rng: Random) -> list[list[str]]:
    files = [
        [_generate_json_line(rng) for _ in range(num_lines)]
        for num_lines in (60, 60, 2, 60)
    ]
    return [*files, files[0][::-1] + [""], files[1] + files[1][:9], ["", " "]]


def _generate_csv_lines(rng: Random, num_rows: int) -> list[str]:
    def generate_record() -> dict:
        code = rng.choice([None, "007", "7"])
        note = rng.choice([None, ' ミ, "a" '])
        return _generate_raw_event(rng) | {
            "account_code": code,
            "note": note,
            "currency": "EUR",
        }

    def format_field(text: str | None) -> str:
        return (
            '"' + text.replace('"', '""') + '"' if text and "," in text else text or ""
        )

    header = rng.sample(list(generate_record()), 7)
    lines = [",".join(header)]
    for record in (generate_record() for _ in range(num_rows)):
        fields = [*(format_field(record[name]) for name in header), "surplus"]
        lines.append(",".join(fields[: rng.choice([3, 7, 7, 7, 8])]))
    return [*lines, ""]


def _build_archive_table(
    rng: Random, extension: str, files: list[list[str]]
) -> pa.Table:
    rows = [
        {
            "source_file": f"feed/{file_index % 2}/é {file_index}+[1]%.{extension}",
            "line_no": line_no,
            "delivered_at": parse_utc(
                INGESTION_TIMESTAMPS[file_index % len(INGESTION_TIMESTAMPS)]
            ),
            "raw_line": line,
        }
        for file_index, lines in enumerate(files)
        for line_no, line in enumerate(lines, 1)
    ]
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows)
