"""A durable commit log of a table's writes and the source positions they reached."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql.types import StructField, StructType

from cupel.folders import Folder


@dataclass(frozen=True)
class WriteRecord:
    """Metadata for a single write to a table.

    Attributes:
        number: the write's sequence number, starting at 1.
        schema: the table schema after the write, as DDL.
        partition_by: the table's partition columns.
        positions: the read position of each source as of this write.
        load_id: the ID of the appended load, if the write was an append.
        partitions: the affected values of the leading partition column, as strings.
        whole_table: whether the write was a full overwrite that dropped all other partitions.
        staged_at: the staging path from which the new rows are copied into the table.
    """

    number: int = 0
    schema: str = ""
    partition_by: list[str] = field(default_factory=list)
    positions: dict[str, int] = field(default_factory=dict)
    load_id: str | None = None
    partitions: list[str | None] = field(default_factory=list)
    whole_table: bool = False
    staged_at: str | None = None

    @property
    def columns(self) -> StructType:
        """The schema as a ``StructType``."""
        return StructType.fromDDL(self.schema) if self.schema else StructType()

    def columns_added_since(self, previous: WriteRecord) -> list[StructField] | None:
        """Return the columns appended since ``previous``, or ``None`` if anything else changed."""
        if not previous.number or previous.partition_by != self.partition_by:
            return None
        if previous.schema == self.schema:
            return []
        old_fields = previous.columns.fields
        fields = self.columns.fields
        return (
            fields[len(old_fields) :]
            if fields[: len(old_fields)] == old_fields
            else None
        )


class ProgressLog:
    """A commit log with one small JSON file per write, also queryable with ``spark.read.json``."""

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        self._latest: WriteRecord | None = None

    def latest(self) -> WriteRecord:
        """Return the latest committed write, or a record with number 0 if there is none.

        The folder is listed only once. Later calls just check for the next sequence number.
        """
        if self._latest is None:
            name = self._folder.last("write-*.json")
            self._latest = self._read(name) if name else WriteRecord()
        while self._folder.has(name := _file_name(self._latest.number + 1, "json")):
            self._latest = self._read(name)
        return self._latest

    def after(self, number: int) -> list[WriteRecord]:
        """Return the writes committed after write ``number``, oldest first."""
        return [self.numbered(n) for n in range(number + 1, self.latest().number + 1)]

    def numbered(self, number: int) -> WriteRecord:
        """Return the committed write with the given sequence number."""
        return self._read(_file_name(number, "json"))

    def unfinished(self) -> WriteRecord | None:
        """Return the pending write that a failed run left uncommitted, if any."""
        name = _file_name(self.latest().number + 1, "begun")
        return self._read(name) if self._folder.has(name) else None

    def begin(self, write: WriteRecord) -> None:
        """Log a staged write before it modifies the table, so that a later run can recover it."""
        self._folder.write(_file_name(write.number, "begun"), json.dumps(asdict(write)))

    def record(self, write: WriteRecord) -> None:
        """Mark a write as committed."""
        commit_file = _file_name(write.number, "json")
        if write.staged_at:
            self._folder.rename(_file_name(write.number, "begun"), commit_file)
        else:
            self._folder.write(commit_file, json.dumps(asdict(write)))

    def _read(self, name: str) -> WriteRecord:
        return WriteRecord(**json.loads(self._folder.read(name)))


def _file_name(number: int, extension: str) -> str:
    return f"write-{number:010d}.{extension}"
