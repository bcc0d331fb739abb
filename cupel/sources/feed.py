"""Configuration for a raw feed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, StringType, TimestampType

from cupel.events import EVENT_COLUMN_TYPES
from cupel.functions.conversion import parse_data_types

FORMATS = ("json", "csv", "parquet")
GROUP_BYTES = 100 * 1024 * 1024


@dataclass(frozen=True)
class Feed:
    """A feed's landing location and read options.

    Attributes:
        landing: the landing folder, read recursively. Files must not change once they have landed.
            Names that start with ``_`` or ``.`` mark uploads in progress and are skipped.
        format: ``json`` (one object per line), ``csv`` (with a header) or ``parquet``.
        name: distinguishes feeds that share a Bronze table, each with its own read position.
        columns: a mapping from source field names to Bronze column names, for renamed fields.
        types: pinned types that override inference, keyed by Bronze column name. Pinned columns
            always exist. Standard event fields use their default types unless listed. Only
            ``event_time`` may be absent, and it is parsed after the read.
        text_fields: JSON or CSV fields, such as codes, to keep as strings even if they look
            numeric. Unlike pinned columns, they exist only once they have appeared in a file.
        tolerant: how to handle a field whose type is incompatible with its Bronze column. By
            default the load is rejected; a tolerant feed stores the field as ``<name>_as_text``.
        group_bytes: the total size of the small files that one task reads.
        cluster_by: columns to Z-order by within each load and date, so that a filter on any of
            them skips most of that date's files.
        rows_per_file: the approximate maximum number of rows in a Z-ordered file.
    """

    landing: str
    format: str = "json"
    name: str = "events"
    columns: Mapping[str, str] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)
    text_fields: Sequence[str] = ()
    tolerant: bool = False
    group_bytes: int = GROUP_BYTES
    cluster_by: Sequence[str] = ()
    rows_per_file: int = 4_000_000

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"format must be one of {', '.join(FORMATS)}, not {self.format!r}"
            )
        if not self.name.isidentifier():
            raise ValueError(
                f"feed name {self.name!r} must be letters, digits and underscores"
            )

    def pinned_types(self) -> dict[str, DataType]:
        """Return the types that override inference, keyed by source field name."""
        defaults = {
            name: dtype
            for name, dtype in EVENT_COLUMN_TYPES.items()
            if name != "event_time"
        }
        pinned = parse_data_types({**defaults, **self.types})
        if pinned.get("event_time") == TimestampType():
            pinned["event_time"] = StringType()
        return dict(zip(self.raw_names(pinned), pinned.values(), strict=True))

    def raw_names(self, names: Iterable[str]) -> list[str]:
        """Map Bronze column names back to their source field names."""
        bronze_to_raw = {bronze: raw for raw, bronze in self.columns.items()}
        return [bronze_to_raw.get(name, name) for name in names]
