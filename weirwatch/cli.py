"""Command-line interface. Each subcommand is a function whose parameters define its options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from weirwatch import schemas
from weirwatch.functions.regions import PRODUCER_REGIONS
from weirwatch.jobs import publishing, training
from weirwatch.jobs import readings as reading_jobs
from weirwatch.jobs.hourly import refresh_hourly_aggregates
from weirwatch.operators import dashboard, features
from weirwatch.operators.export import split_lines
from weirwatch.operators.merge import HOURLY_MERGE, Merge, OnConflict, readings_merge
from weirwatch.operators.online import DETERMINAND_MODEL
from weirwatch.operators.periods import Period
from weirwatch.plans.catalog import QUERIES
from weirwatch.session import build_session
from weirwatch.sources.database import SETTINGS_PREFIX, Database, DatabaseTable
from weirwatch.sources.exports import read_export_files
from weirwatch.sources.feeds import Feed, Stream, open_feed
from weirwatch.sources.folders import (
    Folder,
    publish,
    read_published,
    create_scratch_folder,
)
from weirwatch.sources.keyed_table import (
    KeyedTable,
    Table,
    hourly_table,
    read_readings,
    readings_table,
)
from weirwatch.sources.limits import read_limits
from weirwatch.sources.models import ForestStore
from weirwatch.streaming import metrics, stations
from weirwatch.streaming.decoding import Decode, FromJsonFeed
from weirwatch.streaming.forecast import Forecast, RetrainingForecast
from weirwatch.streaming.job import StreamJob, await_all
from weirwatch.streaming.legacy import LegacyMonitor, Retraining
from weirwatch.streaming.load_tests import Throughput
from weirwatch.streaming.monitor import Monitor
from weirwatch.streaming.preprocess import Preprocess
from weirwatch.streaming.upsert import LivePanels, LiveTotals, Upsert
from weirwatch.streaming.violations import RuleCounters, Violations

MAX_DISPLAY_ROWS = 50

PANELS = {
    "series": dashboard.value_series,
    "legends": dashboard.series_legends,
    "violations": dashboard.violation_count,
    "records": dashboard.record_count,
    "top": dashboard.top_determinands,
    "recent": dashboard.recent_records,
}

OPTIONS = {
    "source": {"help": "feed to read: a folder or kafka://<servers>/<topic>"},
    "feed": {"help": "feed to publish to: a folder or kafka://<servers>/<topic>"},
    "output": {"help": "folder for the job's outputs and reports"},
    "progress": {"help": "folder for checkpoints; give the same one again to resume"},
    "interval": {
        "help": "time between batches, such as '2 seconds'; without it, catch up and stop"
    },
    "export": {"help": "CSV files, or a *.parquet table of line_no and line"},
    "single_line": {
        "action": "store_true",
        "help": "no CSV cell holds a line break: split files",
    },
    "regions": {
        "nargs": "+",
        "choices": PRODUCER_REGIONS,
        "help": "producer regions to send",
    },
    "limit": {"type": int, "help": "records per region; 0 means all"},
    "limits": {"help": "Parquet table of limits; by default the standard limits"},
    "table": {"help": "readings table to upsert into: a folder or db:<name>"},
    "readings": {
        "help": "readings to read: a table's folder, plain Parquet or db:<name>"
    },
    "rows": {"help": "Parquet table of enriched rows"},
    "writes": {"help": "folder of Parquet files with queued writes"},
    "hours": {"help": "the hourly table: a folder or db:<name>"},
    "models": {"help": "folder of saved forests"},
    "determinand": {"help": "the determinand to forecast or show"},
    "window": {"type": int, "help": "train on only this many of the newest readings"},
    "period": {
        "choices": get_args(Period),
        "help": "retrain whenever the feed enters a new one",
    },
    "split": {
        "type": datetime.fromisoformat,
        "help": "readings from this time on are held out",
    },
    "start": {
        "type": datetime.fromisoformat,
        "help": "start of the range; by default an hour ago",
    },
    "end": {
        "type": datetime.fromisoformat,
        "help": "end of the range; by default open",
    },
    "delay_hours": {
        "type": float,
        "help": "how long an hour stays open for late messages",
    },
    "seconds": {"type": float, "help": "length of the run"},
    "on_conflict": {
        "type": OnConflict,
        "help": "fill, replace or ignore a stored id's row",
    },
    "warm_start": {
        "help": "output folder of train-online, to start the online model from"
    },
    "panel": {"choices": PANELS},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": "one of: " + ", ".join(QUERIES),
    },
    "data": {"help": "folder of the input tables"},
}


def _open_database_table(
    spark: SparkSession, address: str, merge: Merge
) -> DatabaseTable:
    database = Database.from_session(spark)
    if database is None:
        raise SystemExit(
            f"set {SETTINGS_PREFIX}url, and any user and password beside it"
        )
    return DatabaseTable(database, address.removeprefix("db:"), merge)


def _open_table(spark: SparkSession, address: str) -> Table:
    if address.startswith("db:"):
        return _open_database_table(
            spark, address, readings_merge(schema=schemas.DETAILED_READING)
        )
    return readings_table(Folder(spark, address))


def _open_hours(spark: SparkSession, address: str) -> Table:
    if address.startswith("db:"):
        return _open_database_table(spark, address, HOURLY_MERGE)
    return hourly_table(Folder(spark, address))


def _open_readings(spark: SparkSession, address: str) -> DataFrame:
    if address.startswith("db:"):
        return _open_table(spark, address).read()
    return read_readings(Folder(spark, address))


def _require_keyed_table(table: Table) -> KeyedTable:
    if not isinstance(table, KeyedTable):
        raise SystemExit("this command needs a table in a folder, not in the database")
    return table


# Maps each location option to the function that opens it once the Spark session exists.
LOCATION_OPENERS = {
    "source": open_feed,
    "feed": open_feed,
    "output": Folder,
    "progress": Folder,
    "table": _open_table,
    "readings": _open_readings,
    "hours": _open_hours,
    "warm_start": lambda spark, path: read_published(
        Folder(spark, path), DETERMINAND_MODEL
    ),
    "models": lambda spark, path: ForestStore(Folder(spark, path)),
}

COMMANDS: dict[str, Callable] = {}


def command(function: Callable) -> Callable:
    """Register a function with signature ``(spark, *options)`` as a subcommand."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _read_export_lines(spark: SparkSession, path: str, single_line: bool) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return split_lines(spark.read.schema(schemas.EXPORT_LINE).parquet(path))
    return read_export_files(
        spark, path, create_scratch_folder(spark, "export"), not single_line
    )


def _read_pending_writes(reader, path: str) -> DataFrame:
    return reader.schema(schemas.PENDING_WRITE).parquet(path)


def _serve(job, stream: Stream, progress: Folder, interval: str | None) -> None:
    if interval:
        await_all(job.start(stream, progress, interval))
    else:
        job.run(stream, progress)


def _serve_readings(
    job: StreamJob, feed: Feed, progress: Folder, interval: str | None
) -> None:
    """Run a job on the enriched feed. State store aggregations do not need ordered input."""
    stream = (
        feed.stream() if isinstance(job, metrics.LiveAggregate) else feed.in_order()
    )
    _serve(FromJsonFeed(job), stream, progress, interval)


def _an_hour_ago() -> datetime:
    return datetime.now(timezone.utc) - timedelta(hours=1)


@command
def publish_regions(
    spark, export, feed, output, regions=PRODUCER_REGIONS, limit=0, single_line=False
):
    """Publish an export to the raw feed, ordered by time within each region."""
    lines = _read_export_lines(spark, export, single_line)
    publishing.publish_by_region(lines, feed, output, regions, limit)


@command
def publish_legacy(spark, export, feed, output, single_line=False):
    """Publish an export to a feed in file order."""
    publishing.publish_in_file_order(
        _read_export_lines(spark, export, single_line), feed, output
    )


@command
def publish_enriched(spark, rows, feed, output):
    """Republish a table of enriched rows to a feed."""
    publishing.publish_readings(
        spark.read.schema(schemas.ENRICHED_MESSAGE).parquet(rows), feed, output
    )


@command
def backfill(spark, export, output, limits=None, single_line=False):
    """Load an export directly into the table <output>/readings."""
    lines = _read_export_lines(spark, export, single_line)
    reading_jobs.backfill(lines, read_limits(spark, limits), output)


@command
def start_table(spark, readings, table):
    """Initialize a target table for streaming upserts from existing readings."""
    if _require_keyed_table(table).folder.names():
        raise SystemExit(f"{table.folder.path} is not empty")
    reading_jobs.validate_readings(readings)
    table.create(readings)


@command
def merge_writes(spark, readings, writes, output, on_conflict=OnConflict.FILL):
    """Merge pending writes into readings in one batch and write the table <output>/readings."""
    reading_jobs.merge_writes(
        readings, _read_pending_writes(spark.read, writes), output, on_conflict
    )


@command
def recheck(spark, readings, output, limits=None):
    """Recompute all violation flags against the limits and write the table <output>/readings."""
    reading_jobs.recheck_flags(readings, read_limits(spark, limits), output)


@command
def publish_table(spark, readings, output):
    """Validate readings and publish a copy optimized for queries by time and determinand."""
    reading_jobs.publish_for_reading(readings, output)


@command
def refresh_hourly(spark, readings, writes, hours):
    """Recompute the hourly aggregates affected by pending writes to the readings."""
    refresh_hourly_aggregates(
        readings, _read_pending_writes(spark.read, writes), _require_keyed_table(hours)
    )


@command
def monitor(
    spark, source, output, progress, limits=None, models=None, table=None, interval=None
):
    """Run preprocessing, limit checks and forecasting on the raw feed."""
    job = Monitor(output, read_limits(spark, limits), models, table)
    _serve(job, source.in_order(), progress, interval)


@command
def legacy_monitor(
    spark,
    source,
    output,
    progress,
    limits=None,
    interval=None,
    period=Retraining.period,
    window=Retraining.window,
):
    """Run the legacy single-pass monitor on the raw feed."""
    job = LegacyMonitor(
        output, read_limits(spark, limits), retraining=Retraining(period, window)
    )
    _serve(job, source.in_order(), progress, interval)


@command
def preprocess(spark, source, output, progress, feed=None, interval=None):
    """Transform the raw feed into the enriched feed."""
    _serve(Preprocess(output, feed), source.in_order(), progress, interval)


@command
def decode(spark, source, output, progress, interval=None):
    """Write the enriched feed as typed rows and its invalid messages as dead letters."""
    _serve(Decode(output), source.in_order(), progress, interval)


@command
def violations(
    spark, source, table, output, progress, limits=None, feed=None, interval=None
):
    """Check the enriched feed against the limits."""
    job = Violations(output, read_limits(spark, limits), table, feed)
    _serve_readings(job, source, progress, interval)


@command
def forecast(
    spark,
    source,
    output,
    progress,
    models=None,
    table=None,
    feed=None,
    interval=None,
    determinand=features.TARGET,
    warm_start=None,
):
    """Forecast the enriched feed with the latest random forest, or the online model as fallback."""
    job = Forecast(output, models, table, feed, determinand, warm_start)
    _serve_readings(job, source, progress, interval)


@command
def refreshing_forecast(
    spark, source, models, output, progress, table=None, feed=None, interval=None
):
    """Forecast the enriched feed and retrain the random forest on it monthly."""
    job = RetrainingForecast(output, models, table, feed)
    _serve_readings(job, source, progress, interval)


@command
def station_forecasts(spark, source, output, progress, interval=None):
    """Forecast the enriched feed with one online model per station."""
    _serve_readings(stations.StationForecasts(output), source, progress, interval)


@command
def previous_values(spark, source, output, progress, interval=None):
    """Add the station's previous value to each target message in the enriched feed."""
    _serve_readings(stations.PreviousValues(output), source, progress, interval)


@command
def hourly(
    spark,
    source,
    output,
    progress,
    hours=None,
    feed=None,
    interval=None,
    delay_hours=None,
):
    """Maintain hourly metrics for the enriched feed, with a watermark if a delay is given."""
    if delay_hours is None:
        job = metrics.HourlyMetrics(output, feed, hours)
    else:
        job = metrics.WatermarkedHourlyMetrics(
            output, timedelta(hours=delay_hours), feed, hours
        )
    _serve_readings(job, source, progress, interval)


@command
def closing_hourly(
    spark, source, output, progress, delay_hours, feed=None, interval=None
):
    """Maintain hourly metrics, close windows after a delay and store late messages separately."""
    job = metrics.ClosingHourlyMetrics(output, timedelta(hours=delay_hours), feed)
    _serve_readings(job, source, progress, interval)


@command
def station_status(
    spark, source, output, progress, limits=None, feed=None, interval=None
):
    """Track each station's latest value and level from the enriched feed."""
    job = metrics.StationStatus(output, read_limits(spark, limits), feed)
    _serve_readings(job, source, progress, interval)


@command
def active_stations(spark, source, output, progress, feed=None, interval=None):
    """Estimate distinct station counts per producer region and day from the enriched feed."""
    _serve_readings(metrics.ActiveStations(output, feed), source, progress, interval)


@command
def counters(spark, source, output, progress, limits=None, interval=None):
    """Count messages, violations, warnings and forecasts due in the enriched feed."""
    job = RuleCounters(output, read_limits(spark, limits))
    _serve_readings(job, source, progress, interval)


@command
def upsert(spark, writes, table, output, progress, interval=None):
    """Upsert pending writes into a readings table."""
    _serve(
        Upsert(output, table),
        _read_pending_writes(spark.readStream, writes),
        progress,
        interval,
    )


@command
def live_totals(spark, writes, table, start, output, progress, interval=None):
    """Upsert pending writes into a readings table and report its totals after each batch."""
    job = LiveTotals(output, _require_keyed_table(table), start)
    _serve(job, _read_pending_writes(spark.readStream, writes), progress, interval)


@command
def live_panels(spark, writes, table, start, output, progress, end=None, interval=None):
    """Upsert pending writes into a readings table and refresh five panels after each batch."""
    job = LivePanels(output, _require_keyed_table(table), start, end)
    _serve(job, _read_pending_writes(spark.readStream, writes), progress, interval)


@command
def sync_database(spark, readings, writes, output, table="db:readings"):
    """Load readings into a database table and upsert pending writes."""
    if not isinstance(table, DatabaseTable):
        raise SystemExit("--table must have the form db:<name>")
    reading_jobs.sync_database(
        readings, _read_pending_writes(spark.read, writes), table, output
    )


@command
def retrain(spark, readings, models, output, window=None, determinand=features.TARGET):
    """Train and save a new random forest version if there are enough readings."""
    training.retrain(readings, models, output, determinand, window)


@command
def train(spark, readings, split, models, output, determinand=features.TARGET):
    """Train, save and evaluate a random forest using a time-based train/test split."""
    rows = features.training_rows(readings.filter(features.is_target(determinand)))
    training.train_and_test(rows, split, models, output)


@command
def train_online(spark, readings, output):
    """Replay readings through one online model per determinand and save the model states."""
    training.train_online_models(readings, output)


@command
def throughput(spark, source, output, progress, seconds=60.0, interval="2 seconds"):
    """Measure how fast the raw feed is consumed and parsed."""
    print(Throughput(output).measure(source.stream(), progress, seconds, interval))


@command
def show_panel(spark, panel, readings, start=None, end=None):
    """Show a dashboard panel for a readings table."""
    PANELS[panel](readings, start or _an_hour_ago(), end).show(
        MAX_DISPLAY_ROWS, truncate=False
    )


@command
def show_hours(spark, hours, start=None, determinand=features.TARGET):
    """Show the dashboard's hourly panel."""
    dashboard.hourly_series(hours.read(), start or _an_hour_ago(), determinand).show(
        MAX_DISPLAY_ROWS
    )


@command
def query(spark, name, data, output=None):
    """Run a predefined query and show its first rows or write the full result."""
    result = QUERIES[name](spark, data)
    if output:
        publish(result, output)
    else:
        result.show(MAX_DISPLAY_ROWS)


def build_parser() -> argparse.ArgumentParser:
    """Build the parser from command signatures. Parameters without defaults are required."""
    parser = argparse.ArgumentParser(
        "weirwatch", description="River and outfall monitoring on Spark."
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, function in COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        subcommand.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for option in list(inspect.signature(function).parameters.values())[1:]:
            subcommand.add_argument(
                "--" + option.name.replace("_", "-"),
                required=option.default is option.empty,
                default=option.default,
                **OPTIONS[option.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("weirwatch").setLevel(logging.INFO)
    settings = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    spark = SparkSession.getActiveSession() or build_session(settings=settings)
    for name in options.keys() & LOCATION_OPENERS.keys():
        if options[name] is not None:
            options[name] = LOCATION_OPENERS[name](spark, options[name])
    COMMANDS[options.pop("command")](spark, **options)
