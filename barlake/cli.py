"""Command-line interface with one subcommand per job."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from barlake.jobs.adoption import adopt_lake
from barlake.jobs.daily import DailySettings, current_run_time, onboard, run_daily
from barlake.jobs.export import ExportStatus, export_tables, warehouse_exports
from barlake.jobs.ingest import (
    catch_up,
    ingest_responses,
    ingest_both_channels,
    ingest_feed,
    ingest_from_provider,
)
from barlake.jobs.refresh import refresh_layers, restate
from barlake.jobs.setup import import_bronze, import_stocks, set_up_warehouse
from barlake.operators.loading import DEFAULT_START_DATE
from barlake.plans.catalog import all_queries
from barlake.plans.dashboards import serve_dashboard
from barlake.schemas import BRONZE, FEED_FILES, PRICE_FEED, STOCKS
from barlake.session import build_session
from barlake.sources.answers import read_answer_folder
from barlake.sources.inputs import read_with_declared_types, read_watchlist, table_path
from barlake.sources.lake import DEFAULT_KEEP, Snapshots, lake_path
from barlake.sources.provider import load_provider
from barlake.sources.warehouse import STAR_SCHEMA, Warehouse
from barlake.streaming.boards import QuoteBoard, RsiWatch, WeeklyBars
from barlake.streaming.job import StreamJob
from barlake.streaming.landing import DEFAULT_BATCH_BYTES, answer_stream, parquet_stream
from barlake.streaming.layers import (
    AnswerStream,
    BronzeStream,
    CrossAlertStream,
    GoldStream,
)
from barlake.streaming.monitoring import (
    ResponseHealthMonitor,
    FeedMonitor,
    OutageTracker,
)


class CommandContext:
    """A command's Spark session and parsed options, with accessors for the configured inputs."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.opened: Warehouse | None = None

    def chosen(self, *names: str) -> dict[str, object]:
        """Return the named options as a dict of keyword arguments."""
        return {name: getattr(self.options, name) for name in names}

    def warehouse(self) -> Warehouse:
        input_paths = filter(
            None,
            (
                vars(self.options).get(name)
                for name in ("bronze", "feed", "landing", "lake")
            ),
        )
        self.opened = self.opened or Warehouse(
            self.spark, self.options.warehouse, self.options.buckets, input_paths
        )
        return self.opened

    def watchlist(self) -> DataFrame:
        if not self.options.watchlist:
            raise SystemExit("this job needs --watchlist")
        return read_watchlist(self.spark, self.options.watchlist)

    def feed(self) -> DataFrame:
        return read_with_declared_types(self.spark, self.options.feed, PRICE_FEED)

    def answers(self) -> DataFrame:
        if self.options.text_files:
            return read_answer_folder(self.spark, self.options.landing)
        return read_with_declared_types(self.spark, self.options.landing, FEED_FILES)


STREAM_JOBS: dict[str, Callable[[CommandContext], StreamJob]] = {
    "bronze": lambda run: BronzeStream(
        run.warehouse(), run.watchlist(), run.options.start_date
    ),
    "gold": lambda run: GoldStream(
        run.warehouse(), run.watchlist(), run.options.start_date
    ),
    "cross-alerts": lambda run: CrossAlertStream(
        run.warehouse(), run.watchlist(), run.options.start_date
    ),
    "answers": lambda run: AnswerStream(run.warehouse()),
    "quotes": lambda run: QuoteBoard(run.warehouse(), run.warehouse().stocks.read()),
    "rsi": lambda run: RsiWatch(run.warehouse()),
    "weekly-bars": lambda run: WeeklyBars(run.warehouse()),
    "monitor": lambda run: FeedMonitor(run.warehouse()),
    "answer-health": lambda run: ResponseHealthMonitor(run.warehouse()),
    "outages": lambda run: OutageTracker(run.warehouse()),
}

_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--buckets": {
        "type": int,
        "help": "buckets of a new warehouse (default: to suit the cores and the input)",
    },
    "--watchlist": {
        "required": True,
        "help": "Parquet table, or JSON object of company names and tickers",
    },
    "--feed": {"required": True, "help": "Parquet file or folder of the typed feed"},
    "--provider": {
        "required": True,
        "type": load_provider,
        "help": "MODULE:FUNCTION that returns a symbol's bars",
    },
    "--connections": {
        "type": int,
        "help": "most requests to the provider at once (default: one per core)",
    },
    "--lookback-days": {
        "type": int,
        "default": 0,
        "help": "also reload so many days before the last stored one",
    },
    "--landing": {
        "required": True,
        "help": "folder in which Parquet files of the job's input land",
    },
    "--text-files": {
        "action": "store_true",
        "help": "the landing folder holds CSV and JSON answers instead",
    },
    "--stocks": {"help": "Parquet table of an existing company dimension"},
    "--bronze": {"help": "Parquet table of existing raw bars"},
    "--start-date": {
        "type": dt.date.fromisoformat,
        "default": DEFAULT_START_DATE,
        "help": "first day to load",
    },
    "--run-time": {
        "type": dt.datetime.fromisoformat,
        "help": "audit time, UTC unless it has a zone (default: now)",
    },
    "--snapshots": {"help": "folder for local snapshots of the tables"},
    "--lake": {"required": True, "help": "root of the data lake"},
    "--keep": {
        "type": int,
        "default": DEFAULT_KEEP,
        "help": "older snapshots to retain (default: %(default)s)",
    },
    "--time-zone": {
        "default": "UTC",
        "help": "zone of the lake's audit times, such as +05:30 or Asia/Amman",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "recompute whole histories, not just what has changed",
    },
    "--company": {"help": "only the company of this name"},
    "--batch-bytes": {
        "type": int,
        "default": DEFAULT_BATCH_BYTES,
        "help": "landed bytes per batch; 0 for all",
    },
    "--text-dates": {"action": "store_true", "help": "export dates and times as text"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--interval": {
        "help": "keep running with this trigger, such as '1 minute' (default: catch up and stop)"
    },
    "--tables": {
        "required": True,
        "help": "a warehouse, a data lake, or a folder of NAME.parquet tables",
    },
    "--set": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
        "help": "a parameter",
    },
    "--output": {
        "help": "new folder for the result as Parquet (default: show the first rows)"
    },
    "job": {"choices": list(STREAM_JOBS)},
    "query": {
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
}

# Query parameter parsers, keyed by the type of the parameter's default. Lists are passed as JSON.
_PARAMETER_PARSERS = {
    dt.date: dt.date.fromisoformat,
    dt.datetime: dt.datetime.fromisoformat,
    int: int,
    tuple: json.loads,
}

_LOAD_SETTINGS = ("run_time", "start_date", "lookback_days")


def _setup(run: CommandContext) -> DataFrame:
    """Create any missing tables and add new companies from the watchlist."""
    return set_up_warehouse(run.warehouse(), run.watchlist())


def _import(run: CommandContext) -> None:
    """Import an existing company dimension and raw table into the warehouse."""
    warehouse = run.warehouse()
    warehouse.create()
    if run.options.stocks:
        import_stocks(
            warehouse, read_with_declared_types(run.spark, run.options.stocks, STOCKS)
        )
    if run.options.bronze:
        import_bronze(
            warehouse, read_with_declared_types(run.spark, run.options.bronze, BRONZE)
        )


def _adopt(run: CommandContext) -> None:
    """Migrate all four tables from the data lake of an existing installation."""
    for result in adopt_lake(run.warehouse(), run.options.lake, run.options.time_zone):
        print(
            f"{result.table_name}: {result.rows_read} rows read, {result.rows_stored} stored"
        )


def _ingest(run: CommandContext) -> DataFrame:
    """Load new bars from the feed into Bronze."""
    return ingest_feed(
        run.warehouse(), run.feed(), run.watchlist(), **run.chosen(*_LOAD_SETTINGS)
    )


def _fetch(run: CommandContext) -> DataFrame:
    """Fetch each tracked symbol's new bars from a provider and load them into Bronze."""
    settings = run.chosen(*_LOAD_SETTINGS, "connections")
    return ingest_from_provider(
        run.warehouse(), run.options.provider, run.watchlist(), **settings
    )


def _ingest_files(run: CommandContext) -> DataFrame:
    """Load new bars from landed CSV and JSON responses into Bronze."""
    outcomes_df = ingest_responses(
        run.warehouse(), run.answers(), run.watchlist(), run.options.start_date
    )
    return outcomes_df.groupBy("outcome").count()


def _ingest_both(run: CommandContext) -> None:
    """Load new bars from the feed and landed responses in a single batch."""
    ingest_both_channels(
        run.warehouse(),
        run.feed(),
        run.answers(),
        run.watchlist(),
        run.options.start_date,
    )


def _catch_up(run: CommandContext) -> None:
    """Load a multi-day backlog with the same result as running each daily load."""
    catch_up(run.warehouse(), run.feed(), run.watchlist(), run.options.start_date)


def _onboard(run: CommandContext) -> DataFrame:
    """Backfill newly tracked symbols through all four tables."""
    return onboard(
        run.warehouse(),
        run.feed(),
        run.watchlist(),
        run.options.run_time,
        run.options.start_date,
    )


def _refresh(run: CommandContext) -> None:
    """Refresh Silver and Gold for the watchlist's symbols, or for all symbols if no watchlist is given."""
    refresh_layers(
        run.warehouse(),
        run.watchlist() if run.options.watchlist else None,
        run.options.rebuild,
    )


def _restate(run: CommandContext) -> DataFrame:
    """Apply late-arriving corrections to stored closes across all layers."""
    return restate(run.warehouse(), run.feed())


def _export(run: CommandContext) -> None:
    """Write snapshots of the four tables and publish them to the lake."""
    exports = [
        export.with_text_dates() if run.options.text_dates else export
        for export in warehouse_exports(run.warehouse())
    ]
    _report_export_statuses(
        export_tables(
            run.spark,
            exports,
            run.options.snapshots,
            run.options.lake,
            run.options.keep,
        )
    )


def _daily(run: CommandContext) -> None:
    """Run setup, ingest (with --feed) or fetch (with --provider), refresh and export in order."""
    options = run.options
    if bool(options.feed) == bool(options.provider):
        raise SystemExit("this job needs either --feed or --provider")
    kwargs = run.chosen(*_LOAD_SETTINGS, "provider", "connections", "keep")
    settings = DailySettings(
        options.watchlist, options.feed, options.snapshots, options.lake, **kwargs
    )
    _report_export_statuses(run_daily(run.warehouse(), settings))


def _compact(run: CommandContext) -> None:
    """Compact the four tables and list the obsolete folders that can then be deleted."""
    for table in map(run.warehouse().table, STAR_SCHEMA):
        table.compact()
        for folder in table.obsolete_folders():
            print(folder)


def _expired(run: CommandContext) -> None:
    """List snapshot folders that are past retention or were orphaned by interrupted exports."""
    for get_path, root in (
        (table_path, run.options.snapshots),
        (lake_path, run.options.lake),
    ):
        for spec in STAR_SCHEMA if root else ():
            for folder in Snapshots(run.spark, get_path(root, spec)).expired_folders(
                run.options.keep
            ):
                print(folder)


def _dashboard(run: CommandContext) -> DataFrame:
    """Serve prices, indicators and signals from a data lake or warehouse without recomputing indicators."""
    return serve_dashboard(run.spark, run.options.tables, run.options.company)


def _stream(run: CommandContext) -> None:
    """Run a streaming job that updates a table from a landing folder."""
    options = run.options
    job = STREAM_JOBS[options.job](run)
    if options.text_files and job.source is not FEED_FILES:
        raise SystemExit(
            f"the {options.job} stream reads the typed feed, not text files"
        )
    if options.text_files:
        stream_df = answer_stream(run.spark, options.landing, options.batch_bytes)
    else:
        stream_df = parquet_stream(
            run.spark, options.landing, job.source, options.batch_bytes
        )
    job.start(stream_df, options.checkpoint, options.interval).awaitTermination()


def _query(run: CommandContext) -> DataFrame:
    """Run a report, a model or a job dry run against a folder of tables."""
    query = all_queries()[run.options.query]
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    params = {
        name: _PARAMETER_PARSERS.get(type(defaults.get(name)), str)(text)
        for name, text in run.options.set
    }
    return query(run.spark, run.options.tables, **params)


_WAREHOUSE_OPTIONS = ("--warehouse", "--buckets")
_LOAD_OPTIONS = (*_WAREHOUSE_OPTIONS, "--watchlist", "--start-date")
_TIMED_LOAD_OPTIONS = (*_LOAD_OPTIONS, "--run-time", "--lookback-days")
_EXPORT_OPTIONS = ("--snapshots", "--lake", "--keep")

_COMMANDS = {
    "daily": (
        _daily,
        (
            *_TIMED_LOAD_OPTIONS,
            "--feed",
            "--provider",
            "--connections",
            *_EXPORT_OPTIONS,
        ),
    ),
    "setup": (_setup, (*_WAREHOUSE_OPTIONS, "--watchlist", "--output")),
    "import": (_import, (*_WAREHOUSE_OPTIONS, "--stocks", "--bronze")),
    "adopt": (_adopt, (*_WAREHOUSE_OPTIONS, "--lake", "--time-zone")),
    "ingest": (_ingest, (*_TIMED_LOAD_OPTIONS, "--feed", "--output")),
    "fetch": (
        _fetch,
        (*_TIMED_LOAD_OPTIONS, "--provider", "--connections", "--output"),
    ),
    "ingest-files": (
        _ingest_files,
        (*_LOAD_OPTIONS, "--landing", "--text-files", "--output"),
    ),
    "ingest-both": (
        _ingest_both,
        (*_LOAD_OPTIONS, "--feed", "--landing", "--text-files"),
    ),
    "catch-up": (_catch_up, (*_LOAD_OPTIONS, "--feed")),
    "onboard": (_onboard, (*_LOAD_OPTIONS, "--feed", "--run-time", "--output")),
    "refresh": (_refresh, (*_WAREHOUSE_OPTIONS, "--watchlist", "--rebuild")),
    "restate": (_restate, (*_WAREHOUSE_OPTIONS, "--feed", "--output")),
    "export": (_export, (*_WAREHOUSE_OPTIONS, *_EXPORT_OPTIONS, "--text-dates")),
    "expired": (_expired, _EXPORT_OPTIONS),
    "compact": (_compact, _WAREHOUSE_OPTIONS),
    "stream": (
        _stream,
        (
            "job",
            *_LOAD_OPTIONS,
            "--landing",
            "--text-files",
            "--checkpoint",
            "--interval",
            "--batch-bytes",
        ),
    ),
    "dashboard": (_dashboard, ("--tables", "--company", "--output")),
    "query": (_query, ("query", "--tables", "--set", "--output")),
}

# Flags that are optional for these commands but required elsewhere.
_OPTIONAL_FLAGS = {
    "daily": ("--feed", "--provider", "--lake"),
    "refresh": ("--watchlist",),
    "export": ("--lake",),
    "expired": ("--lake",),
    "stream": ("--watchlist",),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlake", description="A Spark warehouse for daily share prices."
    )
    parser.add_argument(
        "--master",
        help="Spark master (default: that of spark-submit, else all local cores)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in options:
            argument = subparser.add_argument(option, **_OPTIONS[option])
            if option in _OPTIONAL_FLAGS.get(name, ()):
                argument.required = False
        subparser.set_defaults(action=action, run_time=current_run_time())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    run = CommandContext(
        SparkSession.getActiveSession() or build_session(options.master), options
    )
    result_df = options.action(run)
    if run.opened:
        run.opened.tidy()
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)


def _report_export_statuses(statuses: Sequence[ExportStatus]) -> None:
    """Print each export's status and exit with an error if any export failed."""
    for status in statuses:
        print(f"{status.folder}/{status.table_name}: {status.status}")
    if failed_tables := [status.table_name for status in statuses if status.error]:
        raise SystemExit(f"not exported: {', '.join(failed_tables)}")
