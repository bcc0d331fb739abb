"""Tests for writing and reading seekable WARC bundles, using synthetic pages."""

import io
from datetime import UTC, datetime
from hashlib import sha256

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException

from cupel.llm.warc import Archive, BundleLayout
from tests.llm.corpus import LONG_TEXT, generate_text
from tests.support import frame, collect_sorted_rows

SMALL_LAYOUT = BundleLayout(frame_bytes=2000, bundle_bytes=12_000)
CAPTURED_AT = datetime(2024, 5, 6, tzinfo=UTC)
SITE_PAGES = [(n, f"https://example.com/{n}", generate_text(n, 40)) for n in range(40)]


def pages(spark, *rows):
    df = frame(spark, "page_id bigint, url string, html string", *rows)
    return df.selectExpr("*", "1 AS payload", "2 AS record_id", "3 AS original")


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path / "an archive"))


def test_edge_case_pages_round_trip(spark, archive):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (None, "", ""),
        (1, None, None),
        (2, "a b\r\nX: y", warc_like_html),
        (3, "ü", LONG_TEXT),
    ]
    archive.write(pages(spark, *rows, rows[3], (3, "same id", "other")))
    assert collect_sorted_rows(
        archive.read(), "page_id", "url", "string(payload)", "record_type"
    ) == [
        (None, "", "", "response"),
        (1, None, "", "response"),
        (2, "a%20b%0D%0AX:%20y", warc_like_html, "response"),
        (3, "same%20id", "other", "response"),
        (3, "ü", LONG_TEXT, "response"),
    ]


def test_deduplicates_payloads_of_at_least_100_bytes(spark, archive):
    large, small = "é" * 50, "x" * 99
    rows = [
        (5, "a", large),
        (2, "b", large),
        (None, "c", large),
        (7, "d", small),
        (8, "e", small),
    ]
    archive.write(pages(spark, *rows))
    columns = "page_id", "record_type", "refers_to", "payload_bytes", "payload IS NULL"
    assert collect_sorted_rows(archive.read(), *columns) == [
        (None, "revisit", 2, 100, True),
        (2, "response", None, 100, False),
        (5, "revisit", 2, 100, True),
        (7, "response", None, 99, False),
        (8, "response", None, 99, False),
    ]
    digests = collect_sorted_rows(
        archive.read().filter("payload_bytes = 100"), "payload_digest"
    )
    assert digests == [(sha256(large.encode()).hexdigest(),)] * 3


def test_bundles_are_valid_zstandard_and_deterministic(spark, archive, tmp_path):
    archive.write(pages(spark, *SITE_PAGES), CAPTURED_AT, SMALL_LAYOUT)
    Archive(spark, str(tmp_path / "again")).write(
        pages(spark, *SITE_PAGES[::-1]), CAPTURED_AT, SMALL_LAYOUT
    )
    bundles, rerun_bundles = (
        sorted(tmp_path.glob(f"{subdir}/bundles/*"))
        for subdir in ("an archive", "again")
    )
    assert len(bundles) > 1 and [path.name for path in bundles] == [
        path.name for path in rerun_bundles
    ]

    compressed = io.BytesIO(b"".join(path.read_bytes() for path in bundles))
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert decompressed.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == len(SITE_PAGES)
    assert decompressed.count(b"WARC-Date: 2024-05-06T00:00:00Z\r\n") == len(SITE_PAGES)
    with pytest.raises(AnalysisException):
        archive.write(pages(spark, *SITE_PAGES))


def test_lookup_reads_only_its_frame_and_full_scan_detects_corruption(
    spark, archive, tmp_path
):
    archive.write(pages(spark, *SITE_PAGES), CAPTURED_AT, SMALL_LAYOUT)
    entry = archive.index().filter("frame > 0 AND offset > 0").first()
    # Deliberately corrupt the bundle's first frame.
    with open(tmp_path / "an archive" / "bundles" / entry.bundle, "r+b") as bundle:
        bundle.seek(100)
        bundle.write(b"damage")
    result = archive.read(frame(spark, "record_id string", (entry.record_id,)))
    assert collect_sorted_rows(result, "page_id", "url", "string(payload)") == [
        SITE_PAGES[entry.page_id]
    ]
    with pytest.raises(PythonException, match="DamagedArchiveError"):
        archive.read().collect()


def test_handles_empty_input(spark, archive):
    archive.write(pages(spark))
    assert archive.read().isEmpty()


def test_revisit_records_resolve_to_original_payload(spark, tmp_path):
    html = "<p>Ünï</p>" * 20
    rows = [
        (None, None, html),
        (1, "a", html),
        (2, "b", html),
        (3, "c", "tiny"),
        (4, "d", None),
    ]
    warc_archive = Archive(spark, str(tmp_path))
    warc_archive.write(frame(spark, "page_id bigint, url string, html string", *rows))
    assert collect_sorted_rows(warc_archive.pages()) == [*rows[:-1], (4, "d", "")]
    assert collect_sorted_rows(
        warc_archive.pages(frame(spark, "page_id bigint", (2,)))
    ) == [(2, "b", html)]
