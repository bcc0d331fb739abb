"""Job configuration for a single feed, loaded from a YAML file."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

import yaml
from pyspark.sql import SparkSession

from cupel.errors import ConfigError
from cupel.events import START_DATE
from cupel.folders import Folder
from cupel.lakehouse import TableNames
from cupel.plans.silver import DEFAULT_RULES, SilverRules
from cupel.sources.feed import Feed


@dataclass(frozen=True)
class Config:
    """A parsed configuration file. All sections are optional.

    Attributes:
        feed: attributes of a ``Feed``, such as its format, column mapping and type overrides.
        tables: the feed's table names.
        silver: the rules for transforming deliveries into Silver rows.
        start_date: the earliest date included in the staging view and the revenue mart.
    """

    feed: Mapping[str, object] = field(default_factory=dict)
    tables: TableNames = field(default_factory=TableNames)
    silver: SilverRules = DEFAULT_RULES
    start_date: date = START_DATE

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Config:
        """Load a config file from any file system Spark can access. Unknown keys are an error."""
        directory, separator, filename = path.rpartition("/")
        sections = (
            yaml.safe_load(Folder(spark, directory + separator or ".").read(filename))
            or {}
        )
        try:
            parsed = {
                "tables": TableNames(**sections.get("tables", {})),
                "silver": SilverRules(**sections.get("silver", {})),
                "start_date": date.fromisoformat(
                    str(sections.get("start_date", START_DATE))
                ),
            }
            return cls(**sections | parsed)
        except (TypeError, ValueError) as error:
            raise ConfigError(f"{path}: {error}") from error

    def feed_at(self, landing: str | None = None, **attributes: object) -> Feed:
        """Build the configured feed. Arguments that are not ``None`` override the config file."""
        overrides = {"landing": landing, **attributes}
        try:
            return Feed(
                **{**self.feed, **{k: v for k, v in overrides.items() if v is not None}}
            )
        except (TypeError, ValueError) as error:
            raise ConfigError(f"cannot describe the feed: {error}") from error
