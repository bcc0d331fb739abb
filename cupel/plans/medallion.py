"""Run the medallion pipeline end to end.

Stages communicate only through persisted tables, and each checkpoints its position in the
upstream table. After an interruption at any point, rerunning completes the pending work.
"""

from __future__ import annotations

from datetime import date

from cupel.events import START_DATE
from cupel.lakehouse import Lakehouse
from cupel.plans import bronze, gold, marts, silver
from cupel.plans.silver import DEFAULT_RULES, SilverRules
from cupel.sources.feed import Feed

STAGES = ("bronze", "silver", "gold", "mart")


def run(
    lake: Lakehouse,
    feed: Feed,
    start_date: date = START_DATE,
    rules: SilverRules = DEFAULT_RULES,
    *,
    stop_after: str = "mart",
) -> None:
    """Run the stages on the feed's new files and any backlog from earlier runs."""
    stages = {
        "bronze": lambda: bronze.ingest(lake, feed),
        "silver": lambda: silver.transform(lake, rules),
        "gold": lambda: gold.refresh(lake),
        "mart": lambda: marts.build_revenue_mart(lake, start_date),
    }
    for name in STAGES[: STAGES.index(stop_after) + 1]:
        stages[name]()


def rebuild(
    lake: Lakehouse, start_date: date = START_DATE, rules: SilverRules = DEFAULT_RULES
) -> None:
    """Rebuild Silver, Gold and the mart from all of Bronze, leaving Bronze unchanged."""
    silver.rebuild(lake, rules)
    gold.rebuild(lake)
    marts.build_revenue_mart(lake, start_date)
