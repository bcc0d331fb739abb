"""Command-line interface with one subcommand per job, for use by a scheduler or ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from cupel.analytics.forecast import forecast_revenue
from cupel.analytics.propensity import predict_purchase_propensity
from cupel.audits import raw_lines, raw_schema
from cupel.config import Config
from cupel.errors import CupelError
from cupel.lakehouse import Lakehouse
from cupel.operators import history
from cupel.operators.validation import quality_log
from cupel.plans import (
    bronze,
    gold,
    maintenance,
    marts,
    medallion,
    quarantine,
    records,
    silver,
)
from cupel.plans.erasure import erase_users
from cupel.plans.imports import import_bronze, import_gold, import_silver
from cupel.plans.reports import (
    REPORTS,
    compare_lookup_costs,
    publish_report,
    stage_counts,
)
from cupel.scratch import job_scratch
from cupel.session import start_session
from cupel.sources.feed import FORMATS
from cupel.sources.text_files import read_archive
from cupel.streaming import inputs, intraday, layers, quality

log = logging.getLogger(__name__)

Argument = tuple[str, dict[str, object]]
Job = Callable[[Lakehouse, Config, Namespace], None]

_JOBS: dict[str, tuple[Job, Sequence[Argument]]] = {}

_DATE_OPTIONS = {"type": date.fromisoformat, "help": "a date, such as 2024-01-31"}
_TIME_OPTIONS = {
    "type": datetime.fromisoformat,
    "help": "an ISO time; UTC unless it has an offset",
}
_LANDING_ARG = "--landing", {
    "help": "the folder of raw files, if not in the configuration"
}
_FORMAT_ARG = "--format", {
    "choices": FORMATS,
    "help": "of the raw files; json unless configured",
}
_INPUT_ARG = "input", {"help": "a folder of Parquet files"}

_GOLD_MODES = {
    "upsert": gold.aggregate,
    "changed": gold.upsert_changed,
    "refresh": gold.refresh,
}
_IMPORTS = {"bronze": import_bronze, "silver": import_silver, "gold": import_gold}
_RAW_REPORTS = {
    "schema": raw_schema.inferred_schema,
    "drift": raw_schema.schema_drift,
    "resent_files": raw_lines.resent_files,
}
_STREAM_SCHEMAS = {
    "bronze": inputs.RAW_LINES_SCHEMA,
    "silver": inputs.BRONZE_ROWS_SCHEMA,
    "gold": inputs.BRONZE_ROWS_SCHEMA,
    "mart": inputs.RAW_MESSAGES_SCHEMA,
    "quality": inputs.RAW_MESSAGES_SCHEMA,
    "intraday": inputs.SILVER_ROWS_SCHEMA,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. Exceptions other than ``CupelError`` propagate."""
    args = _build_parser().parse_args(argv)
    _set_up_logging()
    spark = start_session(f"cupel {args.job} {args.database} {args.env}")
    try:
        config = Config.load(spark, args.config) if args.config else Config()
        lake = Lakehouse(spark, args.root, args.database, args.env, config.tables)
        with job_scratch(spark):
            args.run(lake, config, args)
    except CupelError as error:
        log.error("%s failed: %s", args.job, error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--root", required=True, help="the folder that holds the tables"
    )
    common_parser.add_argument(
        "--database", default="lakehouse", help="default: %(default)s"
    )
    common_parser.add_argument(
        "--env", default="dev", help="the environment; default: %(default)s"
    )
    common_parser.add_argument("--config", help="the feed's YAML file")

    parser = argparse.ArgumentParser(
        "cupel", description="Refine raw events into revenue tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, (job, arguments) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, parents=[common_parser], help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for argument, options in arguments:
            subparser.add_argument(argument, **options)
    return parser


def _set_up_logging() -> None:
    """Log to stderr, with no prefix on quality records, unless logging is already configured."""
    if logging.root.handlers:
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    quality_log.addHandler(logging.StreamHandler())
    quality_log.propagate = False


def _register_job(name: str, *arguments: Argument) -> Callable[[Job], Job]:
    """Register a function as a subcommand, using its docstring as the help text."""

    def register(job: Job) -> Job:
        _JOBS[name] = job, arguments
        return job

    return register


@_register_job(
    "run",
    _LANDING_ARG,
    _FORMAT_ARG,
    ("--stop-after", {"choices": medallion.STAGES, "default": "mart"}),
)
def _run_pipeline(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Process new raw files through Bronze, Silver and Gold to the revenue mart."""
    feed = config.feed_at(args.landing, format=args.format)
    medallion.run(
        lake, feed, config.start_date, config.silver, stop_after=args.stop_after
    )


@_register_job(
    "bronze",
    _LANDING_ARG,
    _FORMAT_ARG,
    ("--replace", {"action": "store_true", "help": "don't append"}),
)
def _ingest_bronze(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Ingest raw files not yet processed by a completed run."""
    bronze.ingest(
        lake, config.feed_at(args.landing, format=args.format), replace=args.replace
    )


@_register_job("silver")
def _silver(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Validate and deduplicate Bronze's new loads, and merge them into Silver."""
    silver.transform(lake, config.silver)


@_register_job("gold", ("--mode", {"choices": _GOLD_MODES, "default": "upsert"}))
def _aggregate_gold(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Aggregate Silver into Gold: upsert all rows, upsert changed rows, or refresh affected dates."""
    _GOLD_MODES[args.mode](lake)


@_register_job("mart", ("--start-date", _DATE_OPTIONS))
def _build_mart(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Recreate the staging view and rebuild the daily revenue mart."""
    marts.build_revenue_mart(lake, args.start_date or config.start_date)


@_register_job("user-mart")
def _build_user_mart(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Rebuild the revenue mart at user grain."""
    marts.build_user_revenue_mart(lake)


@_register_job("rebuild", ("--start-date", _DATE_OPTIONS))
def _rebuild(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Rebuild Silver, Gold and the mart from all Bronze data."""
    medallion.rebuild(lake, args.start_date or config.start_date, config.silver)


@_register_job("backfill", ("first", _DATE_OPTIONS), ("last", _DATE_OPTIONS))
def _backfill(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Backfill Gold from the first to the last date, inclusive."""
    gold.backfill(lake, args.first, args.last)


@_register_job("rollback", ("start", _TIME_OPTIONS), ("end", _TIME_OPTIONS))
def _rollback(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Roll back Silver loads ingested from start (inclusive) to end (exclusive)."""
    publish_report(
        lake, "rolled_back", silver.roll_back(lake, args.start, args.end, config.silver)
    )


@_register_job("erase", _INPUT_ARG)
def _erase_users(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Delete events from all layers for each user_id in the input."""
    erase_users(
        lake, lake.spark.read.parquet(args.input), config.start_date, config.silver
    )


@_register_job(
    "quarantine",
    ("--from-start", {"action": "store_true", "help": "read all loads again"}),
)
def _quarantine(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Quarantine new Bronze rows that are missing a required field."""
    quarantine.quarantine_invalid_rows(
        lake, config.silver.required, from_start=args.from_start
    )


@_register_job("quarantine-lines", _LANDING_ARG)
def _quarantine_lines(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Split raw JSON lines into valid events and quarantined lines."""
    quarantine.split_raw_lines(
        lake, read_archive(lake.spark, config.feed_at(args.landing).landing)
    )


@_register_job("replay")
def _replay_quarantine(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Replay quarantined events with epoch or day-first timestamps into Silver."""
    quarantine.replay_quarantined_events(lake, config.silver)


@_register_job("quality")
def _record_quality_metrics(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Record data quality metrics for each ingest run that has none yet."""
    records.append_quality_metrics(lake, config.silver.required)


@_register_job("versions")
def _rebuild_event_versions(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Rebuild the event version history table."""
    records.rebuild_version_history(lake)


@_register_job("silver-as-of", ("cutoff", _TIME_OPTIONS))
def _report_silver_as_of(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Report a snapshot of Silver as of a past ingest time."""
    publish_report(lake, "as_of", history.events_as_of(lake.bronze.read(), args.cutoff))


@_register_job("gold-as-of", ("cutoffs", _TIME_OPTIONS | {"nargs": "+"}))
def _report_gold_as_of(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Report a snapshot of Gold as of each given ingest time."""
    publish_report(
        lake,
        "summaries_as_of",
        history.summaries_as_of(lake.bronze.read(), args.cutoffs),
    )


@_register_job("changes", ("since", _TIME_OPTIONS), ("until", _TIME_OPTIONS))
def _report_changes(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Report the net changes to Silver between two ingest times."""
    publish_report(
        lake,
        "changes",
        history.build_change_feed(lake.bronze.read(), args.since, args.until),
    )


@_register_job("report", ("names", {"choices": REPORTS, "nargs": "+"}))
def _write_reports(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Write the selected audits or analyses to the reports database."""
    for name in args.names:
        publish_report(lake, name, REPORTS[name](lake))


@_register_job("stage-counts")
def _report_stage_counts(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Report how many rows each stage read, rejected, collapsed and wrote."""
    publish_report(lake, "stage_counts", stage_counts(lake, config.start_date))


@_register_job("inspect", ("name", {"choices": _RAW_REPORTS}), _LANDING_ARG)
def _inspect_raw_files(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Report on raw JSON files: inferred schema, schema drift or duplicate files."""
    lines_df = read_archive(lake.spark, config.feed_at(args.landing).landing)
    publish_report(lake, args.name, _RAW_REPORTS[args.name](lines_df))


@_register_job(
    "forecast",
    ("since", _DATE_OPTIONS),
    ("cutoff", _DATE_OPTIONS),
    ("--days", {"type": int, "default": 14}),
)
def _report_forecast(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Fit a model to revenue between two dates, and report a forecast starting at the cutoff."""
    forecast_df = forecast_revenue(
        lake.silver.read(), args.since, args.cutoff, args.days
    )
    publish_report(lake, "forecast", forecast_df)


@_register_job(
    "propensity", ("cutoff", _TIME_OPTIONS), ("--days", {"type": int, "default": 31})
)
def _report_propensity(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Report how likely each known user is to purchase in the days after the cutoff."""
    scores_df = predict_purchase_propensity(
        lake.silver.read(), args.cutoff, timedelta(args.days)
    )
    publish_report(lake, "propensity", scores_df)


@_register_job("compact", _LANDING_ARG)
def _compact_raw_files(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Compact small raw files by copying their lines into a table with fewer, larger files."""
    feed = config.feed_at(args.landing)
    table = lake.beside_events("bronze", "raw_lines")
    maintenance.compact_raw_files(feed.landing, table, feed.group_bytes)


@_register_job(
    "fold-loads",
    ("--min-loads", {"type": int, "default": 100, "help": "default: %(default)s"}),
)
def _compact_bronze(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Compact small files in Bronze date partitions that have accumulated many loads."""
    bronze.fold_loads(lake, args.min_loads, config.feed_at(landing=""))


@_register_job("cluster", ("columns", {"nargs": "+"}), ("--files", {"type": int}))
def _zorder_bronze(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Write a Z-ordered copy of Bronze, and report the lookup cost savings for each column."""
    table = maintenance.get_clustered_bronze_table(lake)
    maintenance.cluster_table(lake.bronze.read(), table, args.columns, args.files)
    publish_report(lake, "lookup_costs", compare_lookup_costs(lake, args.columns))


@_register_job("import", ("layer", {"choices": _IMPORTS}), _INPUT_ARG)
def _import_table(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Import a layer's table from a legacy system."""
    _IMPORTS[args.layer](lake, lake.spark.read.parquet(args.input))


@_register_job("migrate", _INPUT_ARG, ("--old-partition", {"default": "load_day"}))
def _migrate(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Migrate an all-string event table to a typed table, and verify that no rows were lost."""
    legacy_df = lake.spark.read.parquet(args.input)
    table = lake.beside_events("bronze", "migrated")
    maintenance.migrate_text_table(legacy_df, table, args.old_partition)


@_register_job(
    "stream",
    ("target", {"choices": _STREAM_SCHEMAS}),
    _INPUT_ARG,
    (
        "--every",
        {"help": "keep running, with a batch at an interval such as '5 minutes'"},
    ),
    ("--batch-bytes", {"type": int, "help": "the most input that one batch takes"}),
)
def _stream(lake: Lakehouse, config: Config, args: Namespace) -> None:
    """Stream Parquet files from a folder into the target table as they arrive."""
    schema = _STREAM_SCHEMAS[args.target]
    trigger_interval = args.every
    stream_df = inputs.read_parquet_stream(
        lake.spark, args.input, schema, args.batch_bytes
    )
    match args.target:
        case "bronze":
            query = layers.lines_to_bronze(lake, stream_df, every=trigger_interval)
        case "silver" | "gold":
            query = layers.stream_deliveries_to_silver(
                lake,
                stream_df,
                config.silver,
                refresh_gold=args.target == "gold",
                every=trigger_interval,
            )
        case "mart":
            query = layers.messages_to_mart(
                lake, stream_df, config.start_date, trigger_interval
            )
        case "quality":
            query = quality.monitor_quality(lake, stream_df, every=trigger_interval)
        case _:
            query = intraday.report_intraday_revenue(lake, stream_df, trigger_interval)
    query.awaitTermination()
