"""Store web pages in seekable Zstandard WARC bundles, deduplicating identical payloads.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index``, which maps each record
id to its bundle, its frame and its offset within the frame. Tasks write and read the bundles
through PyArrow, so the folder must be on a file system accessible to both PyArrow and Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cupel.folders import Folder
from cupel.functions.periods import to_utc
from cupel.llm.groups import deduplicate_by_key, with_group_aggregates
from cupel.llm.seekable import SeekableReader, SeekableWriter
from cupel.llm.tasks import Batches, map_batches
from cupel.llm.warc_records import format_record, parse_record
from cupel.operators.skew import join_lookup
from cupel.scratch import materialize, scratch_folder

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "bundle": pa.string(),
        "frame": pa.int32(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
    }
)
# Number of adjacent frames read together, to amortize the cost of loading the bundle's seek table.
_FRAMES_PER_READ = 8


@dataclass(frozen=True)
class BundleLayout:
    """Size and compression settings for bundles.

    Attributes:
        frame_bytes: the target uncompressed frame size. Each lookup decompresses a whole frame.
        bundle_bytes: the target uncompressed bundle size.
        level: the Zstandard compression level.
        least_revisit_bytes: the minimum payload size to deduplicate. Smaller payloads are always
            stored, because a revisit record would save no space.
    """

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 256 << 20
    level: int = 3
    least_revisit_bytes: int = 100


class Archive:
    """A write-once folder of WARC bundles and their index."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, folder).location()
        self._bundles = quote(f"{self._folder}/bundles", safe=":/@")

    def write(
        self,
        pages: DataFrame,
        captured_at: datetime | None = None,
        layout: BundleLayout = BundleLayout(),
    ) -> None:
        """Write a record for each ``page_id``, ``url`` and ``html``; fail if the archive exists.

        Among pages with identical payloads, the smallest page id (nulls last) is written as a
        response and the rest as revisits of it. Null html is stored as an empty payload, while
        null ids and URLs are preserved. Spaces and control characters in URLs are percent-encoded.
        Rows that match on all three columns are deduplicated.

        Bundles are content-addressed and published only when complete, so task retries are
        idempotent. Only bundles listed in the index that Spark committed are ever read.
        """
        timestamp = f"{to_utc(captured_at or datetime.now(UTC)):%Y-%m-%dT%H:%M:%SZ}"
        records = _build_records(pages)
        with scratch_folder(self._spark) as scratch:
            revisits = _find_revisits(records, layout.least_revisit_bytes, scratch)
            joined = deduplicate_by_key(records, "record_id").join(
                revisits, "record_id", "left"
            )
            deduped = joined.withColumn(
                "payload", F.when(F.isnull("original"), F.col("payload"))
            )
            write_bundles = partial(_write_bundles, self._bundles, timestamp, layout)
            index = map_batches(
                deduped.sortWithinPartitions("record_id"),
                write_bundles,
                _to_ddl(_INDEX_SCHEMA),
            )
            index.write.parquet(f"{self._folder}/index")

    def index(self) -> DataFrame:
        """Return each ``record_id`` and ``page_id`` with its bundle, frame, offset and length."""
        return self._spark.read.schema(_to_ddl(_INDEX_SCHEMA)).parquet(
            f"{self._folder}/index"
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read all records, or those matching ``keys`` (one ``record_id`` or ``page_id`` column).

        Only the required frames are fetched, once each, and large bundles are split across tasks.
        A revisit has a null ``payload``, the size and digest of the original payload, and the page
        id and record id of the response that it ``refers_to``.
        """
        index = self.index()
        if keys is not None:
            index = index.join(keys, keys.columns, "left_semi")
        locations = F.sort_array(
            F.collect_list(F.array("frame", "offset", "length"))
        ).alias("places")
        frame_ranges = index.withColumn(
            "stretch", F.floor(F.col("frame") / _FRAMES_PER_READ)
        )
        # The index is far smaller than the data it references, so Spark must not size tasks by it.
        num_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = frame_ranges.repartition(num_partitions, "bundle", "stretch")
        requests = repartitioned.groupBy("bundle", "stretch").agg(locations)
        return map_batches(
            requests, partial(_read_records, self._bundles), _to_ddl(_RECORD_SCHEMA)
        )

    def pages(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the ``page_id``, ``url`` and ``html`` of the records selected by ``read``.

        Revisits are resolved to the payload of their response, which is fetched once regardless
        of how many revisits refer to it. Null html is returned as an empty string.
        """
        records = materialize(self.read(keys))
        revisits = records.filter("record_type = 'revisit'").select(
            "page_id", "url", F.col("refers_to_record").alias("record_id")
        )
        originals = self.read(revisits.select("record_id").distinct())
        resolved = join_lookup(
            revisits, originals.select("record_id", "payload"), ["record_id"]
        )
        page_columns = "page_id", "url", F.col("payload").cast("string").alias("html")
        responses = records.filter("record_type = 'response'")
        return responses.select(*page_columns).union(resolved.select(*page_columns))


def _to_ddl(schema: pa.Schema) -> str:
    return from_arrow_schema(schema).toDDL()


def _build_records(pages: DataFrame) -> DataFrame:
    """Convert pages to records with a payload and a deterministic, content-derived UUIDv8."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    records = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.length(payload).alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    record_hash = F.sha2(F.to_json(F.struct("page_id", "url", "payload_digest")), 256)
    pattern = "^(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    replacement = "urn:uuid:$1-$2-8$3-8$4-$5"
    return records.withColumn(
        "record_id", F.regexp_replace(record_hash, pattern, replacement)
    )


def _find_revisits(records: DataFrame, min_bytes: int, scratch: str) -> DataFrame:
    """Return each revisit's ``record_id`` and ``original``, without shuffling payloads."""
    page = F.struct(
        F.isnull("page_id").alias("lacks_id"), "page_id", "record_id"
    ).alias("page")
    candidates = records.filter(F.col("payload_bytes") >= min_bytes).select(
        "payload_digest", page
    )
    original = F.min("page").alias("original")
    grouped = with_group_aggregates(
        materialize(candidates, scratch), "payload_digest", "page", original
    )
    revisits = grouped.filter("page != original").select("page.record_id", "original")
    return deduplicate_by_key(revisits, "record_id")


def _write_bundles(
    uri: str, stamp: str, layout: BundleLayout, batches: Batches
) -> Batches:
    fs, folder = FileSystem.from_uri(uri)
    pages = (page for batch in batches for page in batch.to_pylist())
    for first_page in pages:
        fs.create_dir(folder)
        temp_path = f"{folder}/_draft-{uuid4().hex}"
        with fs.open_output_stream(temp_path) as sink:
            name, entries = _fill_bundle(
                sink, chain([first_page], pages), stamp, layout
            )
        if fs.get_file_info(f"{folder}/{name}").is_file:
            fs.delete_file(temp_path)
        else:
            fs.move(temp_path, f"{folder}/{name}")
        record_ids, page_ids, *location_columns = zip(*entries, strict=True)
        yield pa.record_batch(
            [record_ids, page_ids, [name] * len(entries), *location_columns],
            _INDEX_SCHEMA,
        )


def _fill_bundle(
    sink: pa.NativeFile, pages: Iterator[dict], stamp: str, layout: BundleLayout
) -> tuple[str, list[tuple]]:
    """Write pages until the bundle is full, and return its file name and index entries."""
    writer = SeekableWriter(sink, layout.frame_bytes, layout.level)
    entries = []
    size = 0
    for page in pages:
        record = format_record(page, stamp)
        entries.append(
            (page["record_id"], page["page_id"], *writer.add(record), len(record))
        )
        size += len(record)
        if size >= layout.bundle_bytes:
            break
    return f"{writer.finish()[:32]}.warc.zst", entries


def _read_records(uri: str, batches: Batches) -> Batches:
    fs, folder = FileSystem.from_uri(uri)
    for request in (row for batch in batches for row in batch.to_pylist()):
        with fs.open_input_file(f"{folder}/{request['bundle']}") as source:
            reader = SeekableReader(source)
            frames = {
                n: reader.frame(n)
                for n in {location[0] for location in request["places"]}
            }
        records = [
            parse_record(frames[n][offset : offset + size])
            for n, offset, size in request["places"]
        ]
        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
