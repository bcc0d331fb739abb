"""Build Bronze, Silver and Gold tables and a revenue mart from raw event files on plain Spark."""

from cupel.config import Config
from cupel.lakehouse import Lakehouse, TableNames
from cupel.plans.silver import SilverRules
from cupel.session import configure, start_session
from cupel.sources.feed import Feed

__all__ = [
    "Config",
    "Feed",
    "Lakehouse",
    "SilverRules",
    "TableNames",
    "configure",
    "start_session",
]
