"""Resolve column names and source file paths for raw data."""

from __future__ import annotations

import zlib
from collections.abc import Collection, Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cupel.events import AUDIT_COLUMNS, LOAD_ID, UNPARSED_LINE, UNPARSED_TIME
from cupel.folders import Folder

# Columns added by the pipeline. A raw field with one of these names is stored as ``raw_<name>``.
RESERVED_COLUMNS = (
    *AUDIT_COLUMNS,
    UNPARSED_TIME,
    UNPARSED_LINE,
    "_silver_processed_at",
    "date",
    LOAD_ID,
)


def source_file(spark: SparkSession, landing: str) -> Column:
    """Return the path of each row's source file, relative to ``landing``.

    Select it directly from the file scan. If ``landing`` is a single file, this is the file name.
    """
    prefix = Folder(spark, landing).encoded_location().rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    start = F.instr(path, prefix)
    relative_path = F.when(start > 0, F.substr(path, start + len(prefix)))
    encoded = relative_path.otherwise(F.col("_metadata.file_name"))
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(encoded)


def resolve_column_names(
    fields: Iterable[str],
    preferred: Collection[str] = (),
    reserved: Collection[str] = RESERVED_COLUMNS,
) -> dict[str, str]:
    """Map each raw field to a column name, resolving name collisions.

    Tables are case-insensitive but raw files are not. When fields differ only by case, the one in
    ``preferred``, or else the most lowercase one, keeps its name. The others are suffixed with a
    CRC32 of their name.
    """
    fields = list(fields)
    canonical_names = {
        name.lower(): name for name in sorted(fields, key=lambda n: (n in preferred, n))
    }
    column_names = {}
    for name in fields:
        prefix = "raw_" if name.lower() in reserved or not name else ""
        suffix = (
            ""
            if canonical_names[name.lower()] == name
            else f"_{zlib.crc32(name.encode()):08x}"
        )
        column_names[name] = prefix + name + suffix
    return column_names
