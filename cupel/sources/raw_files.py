"""Read a feed's JSON, CSV or Parquet files into a typed DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cupel.errors import ConfigError
from cupel.scratch import materialize
from cupel.sources.csv_files import scan_csv, parse_csv_scans
from cupel.sources.feed import Feed
from cupel.sources.json_lines import infer_fields, parse_lines, with_parsed_record
from cupel.sources.listing import (
    escape_glob_paths,
    list_files_in_batches,
    warn_skipped_paths,
)
from cupel.sources.parquet_files import scan_parquet, unify_parquet_scans
from cupel.sources.text_files import read_lines


def read_feed(
    spark: SparkSession,
    feed: Feed,
    path_batches: Iterable[Sequence[str]] | None = None,
    target_schema: StructType | None = None,
) -> DataFrame:
    """Read all records and fields of the given files, or the whole feed, with ``_source_file``.

    Types that the feed does not pin are inferred across all files, regardless of batching.
    ``target_schema`` is the schema of the destination table, used to resolve types that are
    ambiguous from the values alone.
    """
    scans = _scan_files(
        spark, feed, path_batches or list_files_in_batches(spark, feed.landing)
    )
    if not scans:
        raise ConfigError(f"there is no file with any content below {feed.landing}")
    pinned_types = feed.pinned_types()
    text_fields = feed.raw_names(feed.text_fields)
    if feed.format == "json":
        lines_df = reduce(DataFrame.union, scans)
        fields = infer_fields(
            with_parsed_record(lines_df), target_schema, [*pinned_types, *text_fields]
        )
        df = parse_lines(lines_df, fields, pinned_types)
    elif feed.format == "csv":
        df = parse_csv_scans(scans, pinned_types, target_schema, text_fields)
    else:
        df = unify_parquet_scans(scans, pinned_types, feed.tolerant)
    return df.withColumnsRenamed(dict(feed.columns))


def _scan_files(
    spark: SparkSession, feed: Feed, path_batches: Iterable[Sequence[str]]
) -> list[DataFrame]:
    """Scan the files without resolving column types.

    If there are multiple batches, each is first materialized into a few large files, so that no
    query plan has to hold the paths of the entire backlog.
    """

    def scan_batch(paths: Sequence[str]) -> list[DataFrame]:
        warn_skipped_paths(spark, feed.landing, paths)
        if feed.format == "json":
            return [read_lines(spark, feed.landing, escape_glob_paths(paths))]
        return (scan_csv if feed.format == "csv" else scan_parquet)(
            spark, feed.landing, paths
        )

    path_batches = iter(path_batches)
    first_two = list(islice(path_batches, 2))
    scans = chain.from_iterable(map(scan_batch, chain(first_two, path_batches)))
    return list(scans if len(first_two) < 2 else map(materialize, scans))
