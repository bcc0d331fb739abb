"""Detect malformed lines and duplicate files in an archive of raw JSON lines.

The archive has one row per line: ``source_file``, ``line_no``, ``delivered_at``, ``raw_line``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from cupel.events import EVENT_COLUMN_TYPES
from cupel.functions.columns import prevent_pushdown
from cupel.functions.conversion import has_text, parse_text
from cupel.operators.skew import join_lookup
from cupel.scratch import materialize
from cupel.sources.json_lines import with_parsed_record

_CHECKED_FIELDS = ("event_time", "user_id", "amount")


def with_rejection_reason(lines: DataFrame) -> DataFrame:
    """Return non-blank lines with their parsed ``record`` and first rejection ``reason``, if any.

    A line is rejected for malformed JSON or any value that ingestion would silently cast to null.
    Missing or null fields are not rejected here; validation handles those.
    """
    raw_fields = {
        name: F.try_variant_get("record", f"$.{name}", "string")
        for name in _CHECKED_FIELDS
    }
    reason = F.when(F.col("record").isNull(), "not_an_object")
    for name in raw_fields:
        parsed_value = parse_text(
            F.col(name), DataType.fromDDL(EVENT_COLUMN_TYPES[name])
        )
        reason = reason.when(
            F.col(name).isNotNull() & parsed_value.isNull(), f"bad_{name}"
        )
    records_df = with_parsed_record(lines.filter(has_text(F.col("raw_line"))))
    return (
        records_df.withColumns(raw_fields)
        .withColumn("reason", prevent_pushdown(reason))
        .drop(*raw_fields)
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Match each file to the earliest delivered file with the same lines, in any order.

    A file's fingerprint is the sum of its lines' SHA-256 digests, using four 60-bit chunks of each.
    The sum is order-independent, sensitive to duplicate lines, and supports partial aggregation.
    """
    is_non_blank = has_text(F.col("raw_line"))
    digests_df = lines.withColumn(
        "digest", F.when(is_non_blank, F.sha2("raw_line", 256))
    )
    digest_chunks = [
        F.conv(F.substring("digest", 1 + 15 * i, 15), 16, 10) for i in range(4)
    ]
    fingerprint = F.array(
        *[F.sum(chunk.cast("bigint").cast("decimal(28,0)")) for chunk in digest_chunks]
    )
    files_df = materialize(
        digests_df.groupBy("source_file")
        .agg(
            F.min("delivered_at").alias("delivered_at"),
            F.count("digest").alias("line_count"),
            fingerprint.alias("fingerprint"),
        )
        .filter("line_count > 0")
    )
    content_keys = ["fingerprint", "line_count"]
    originals_df = files_df.groupBy(*content_keys).agg(
        F.min(F.struct("delivered_at", "source_file")).source_file.alias(
            "original_file"
        ),
        F.count("*").alias("copies"),
    )
    return join_lookup(files_df, originals_df, content_keys).select(
        "source_file",
        "original_file",
        (F.col("source_file") != F.col("original_file")).alias("is_resent"),
        "line_count",
        "copies",
    )


def compute_line_stats(lines: DataFrame) -> DataFrame:
    """Compute per-file total and distinct line counts, and total and max line size in UTF-8 bytes."""
    line_bytes = F.octet_length("raw_line").cast("bigint")
    return lines.groupBy("source_file").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("raw_line").alias("distinct_lines"),
        F.sum(line_bytes).alias("byte_count"),
        F.max(line_bytes).alias("longest_line"),
    )
