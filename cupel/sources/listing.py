"""List raw files and group them by header or footer metadata."""

from __future__ import annotations

import logging
import posixpath
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from cupel.folders import Folder

log = logging.getLogger(__name__)

# Maximum number of files per scan. Limits the size of path lists without affecting results.
FILES_PER_SCAN = 100_000


def list_files_in_batches(spark: SparkSession, landing: str) -> Iterator[list[str]]:
    """Recursively list a directory, or a single file, batched by ``iter_path_batches``."""
    return iter_path_batches(
        spark.read.load(landing, "binaryFile", recursiveFileLookup=True)
    )


def iter_path_batches(listing_df: DataFrame) -> Iterator[list[str]]:
    """Iterate over the ``path`` column in sorted batches of at most ``FILES_PER_SCAN``."""
    paths = listing_df.select("path").hint("rebalance").toLocalIterator()
    return map(sorted, batched((path for (path,) in paths), FILES_PER_SCAN))


def escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark readers treat the paths literally."""
    return [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]


def warn_skipped_paths(spark: SparkSession, landing: str, paths: Sequence[str]) -> None:
    """Warn about underscore-prefixed entries, which Spark skips, in the ancestors of ``paths``."""
    root = Folder(spark, landing)
    prefix, folders = root.location() + "/", set()
    for path in (
        path.removeprefix(prefix) for path in paths if path.startswith(prefix)
    ):
        while path and (path := posixpath.dirname(path)) not in folders:
            folders.add(path)
    for folder in escape_glob_paths(sorted(folders)):
        if skipped := sorted(set(root.modified(f"./{folder}/_*")) - {"_SUCCESS"}):
            log.warning(
                "skipping %d upload(s) in /%s, such as %s",
                len(skipped),
                folder,
                skipped[0],
            )


def group_files_by(
    spark: SparkSession,
    paths: Sequence[str],
    describe: Callable[[FileSystem, str], str],
) -> dict[str, list[str]]:
    """Group files by the key that ``describe`` computes on the executors using PyArrow.

    Pass a nested function so that it is pickled by value.
    """

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            locations = [
                FileSystem.from_uri(quote(p, safe=":/@"))
                for p in batch["path"].to_pylist()
            ]
            keys = pa.array(
                [describe(*location) for location in locations], pa.string()
            )
            yield batch.append_column("kind", keys)

    listing_df = spark.createDataFrame(pa.table({"path": paths}))
    groups = defaultdict(list)
    for path, key in listing_df.mapInArrow(
        describe_batches, "path string, kind string"
    ).collect():
        groups[key].append(path)
    return dict(sorted(groups.items()))
