"""The databases and tables of one environment."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cupel.errors import ConfigError
from cupel.folders import Folder
from cupel.session import configure
from cupel.sinks.catalog import create_database
from cupel.sinks.table import Table


@dataclass(frozen=True)
class TableNames:
    """Table names for a feed. Feeds that share the same databases need distinct names."""

    events: str = "events"
    summary: str = "daily_event_summary"
    staging: str = "stg_events"
    revenue: str = "fct_daily_revenue"


class Lakehouse:
    """One database per layer, named ``<database>_<env>_<layer>`` and stored under ``root``.

    A layer's database is created along with its first table or view.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "lakehouse",
        env: str = "dev",
        names: TableNames | None = None,
    ) -> None:
        self.spark = configure(spark)
        self.names = names or TableNames()
        self._prefix = _normalize_identifier(f"{database}_{env}")
        self._root = Folder(spark, f"{root}/{self._prefix}").location()
        self._tables: dict[tuple[str, str], Table] = {}

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table in the given layer. The table may not exist yet."""
        if (layer, name) not in self._tables:
            self._tables[layer, name] = Table(
                self.spark, *self._database(layer), _normalize_identifier(name)
            )
        return self._tables[layer, name]

    def create_view(self, layer: str, name: str, query: str) -> str:
        """Create or replace a view in a layer and return its qualified name."""
        database, location = self._database(layer)
        create_database(self.spark, database, location)
        view_name = f"{database}.{_normalize_identifier(name)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
        return view_name

    @property
    def bronze(self) -> Table:
        """All ingested records, with audit columns."""
        return self.table("bronze", self.names.events)

    @property
    def silver(self) -> Table:
        """The latest valid delivery of each event."""
        return self.table("silver", self.names.events)

    @property
    def gold(self) -> Table:
        """Metrics aggregated by day and event type."""
        return self.table("gold", self.names.summary)

    @property
    def revenue(self) -> Table:
        """The finance mart."""
        return self.table("marts", self.names.revenue)

    def beside_events(self, layer: str, suffix: str) -> Table:
        """Return an auxiliary table of the feed, such as ``events_quarantine``."""
        return self.table(layer, f"{self.names.events}_{suffix}")

    def _database(self, layer: str) -> tuple[str, str]:
        return _normalize_identifier(f"{self._prefix}_{layer}"), f"{self._root}/{layer}"


def _normalize_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ConfigError(
            f"{name!r} must be a letter followed by letters, digits or underscores"
        )
    return name.lower()
