"""The command line. Rows are printed as JSON lines, or written as Parquet with `--out`."""

import argparse
import inspect
import json
import time
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from blocklag.functions.clock import to_utc, midnight, utc_now
from blocklag.plans import (
    catalog,
    create,
    ingest,
    learning,
    maintain,
    publish,
    repair,
    rollups,
    spends,
)
from blocklag.queries.common import hex_encode_binary_columns
from blocklag.queries.index import QUERIES
from blocklag.rules import PENDING_HORIZON, REFRESH_PERIOD, REPORT_WINDOW
from blocklag.runtime import build_session
from blocklag.sources.landing import FORMATS, JSON_WRITE_OPTIONS, Landing, read_table
from blocklag.sources.schemas import MEMPOOL_SNAPSHOTS, TX_OBSERVATIONS, TXS
from blocklag.sources.store import History, open_store
from blocklag.streaming.alerts import start_overdue_alerts
from blocklag.streaming.confirmations import start_confirmation_waits
from blocklag.streaming.enrichment import finish_enrichment, start_enrichment
from blocklag.streaming.first_seen import start_first_seen
from blocklag.streaming.ingest import start_ingest
from blocklag.streaming.late_links import start_late_links, snapshot_unlinked_txs
from blocklag.streaming.refresh import start_refresh
from blocklag.streaming.relay import start_activity, start_live_pane
from blocklag.streaming.results import RESULT_NAMES, read_result
from blocklag.streaming.spells import start_spells

STREAMS = {
    "ingest": start_ingest,
    "refresh": start_refresh,
    "fees": start_enrichment,
    "first-seen": start_first_seen,
    "late-links": start_late_links,
    "waits": start_confirmation_waits,
    "alerts": start_overdue_alerts,
    "spells": start_spells,
    "pane": start_live_pane,
    "activity": start_activity,
}

Arguments = argparse.Namespace


def create_command(spark: SparkSession, args: Arguments) -> None:
    """Create a store, replacing any that is there."""
    create.create_store(spark, args.store, args.history)


def import_command(spark: SparkSession, args: Arguments) -> None:
    """Create a store from the text dumps of a database, replacing any that is there."""
    create.import_dumps(spark, args.dumps, args.store)


def export_command(spark: SparkSession, args: Arguments) -> None:
    """Write the store's five tables as text dumps."""
    create.export_dumps(spark, args.store, args.dumps)


def ingest_command(spark: SparkSession, args: Arguments) -> None:
    """Merge landed sightings and polls into the store."""
    ingest.ingest_sightings(
        spark, Landing(args.landing, args.format), args.store, args.detect_bulletins
    )


def publish_command(spark: SparkSession, args: Arguments) -> None:
    """Publish the weekly reports."""
    publish.publish_reports(spark, args.store, args.as_of)


def update_command(spark: SparkSession, args: Arguments) -> None:
    """Ingest, then publish."""
    publish.ingest_and_publish(
        spark,
        Landing(args.landing, args.format),
        args.store,
        args.as_of,
        args.detect_bulletins,
    )


def report_command(spark: SparkSession, args: Arguments) -> None:
    """Print one published document as it stands."""
    document = publish.look_up_reports(spark, args.store, [args.key]).first()
    if not document.found:
        raise SystemExit(f"no report is published under {args.key!r}")
    print(document.value)


def dashboard_command(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard's tables from the published reports."""
    publish.build_dashboard(spark, args.store, args.dashboard)


def purge_command(spark: SparkSession, args: Arguments) -> None:
    """Delete the links of transactions whose block was seen before them."""
    maintain.purge_negative_waits(spark, args.store, args.as_of, args.cascade)


def backfill_command(spark: SparkSession, args: Arguments) -> None:
    """Give stored transactions without a fee the one from a later poll."""
    maintain.backfill_missed_fees(
        spark,
        args.store,
        Landing(args.landing, args.format).read(spark, MEMPOOL_SNAPSHOTS),
    )


def repair_command(spark: SparkSession, args: Arguments) -> None:
    """Rebuild damaged transactions from their own or sighted bytes, and print how many had each outcome."""
    observations = Landing(args.landing, args.format).read(spark, TX_OBSERVATIONS)
    _write_output(
        repair.repair_store(spark, args.store, observations).groupBy("outcome").count(),
        None,
    )


def spends_command(spark: SparkSession, args: Arguments) -> None:
    """Decode what each transaction spends, once for all queries that take --spends."""
    spends.write_spends(read_table(spark, args.tables, TXS), args.spends)


def compact_command(spark: SparkSession, args: Arguments) -> None:
    """Fold in late fees, merge the store's small folders and file its links by week, which speeds up reports."""
    maintain.compact_store(spark, args.store)


def retired_command(spark: SparkSession, args: Arguments) -> None:
    """Print the current version and the folders that it no longer needs. Nothing is deleted."""
    tables = open_store(spark, args.store)
    print(
        json.dumps(
            {
                "version": tables.version,
                "retired": tables.retired_since(args.since_version),
            }
        )
    )


def rollup_command(spark: SparkSession, args: Arguments) -> None:
    """Write, or write again, some days of the status history and of the daily summaries."""
    days = (args.first_day, args.last_day)
    history = History.of_store(
        open_store(spark, args.store), since=midnight(args.first_day) - REPORT_WINDOW
    )
    rollups.write_status_history(history, args.rollups, days)
    rollups.write_rate_summaries(history.txs, args.rollups, days)
    if args.landing:
        observations = Landing(args.landing, args.format).read(spark, TX_OBSERVATIONS)
        rollups.write_traffic_summaries(observations, args.rollups, days)


def train_command(spark: SparkSession, args: Arguments) -> None:
    """Fit a model on the store and save it."""
    learning.train(spark, args.model, args.store, args.as_of, args.model_path)


def score_command(spark: SparkSession, args: Arguments) -> None:
    """Apply a saved model to the transactions of the last 72 hours."""
    _write_output(
        learning.score(
            spark, args.model, args.store, args.as_of - PENDING_HORIZON, args.model_path
        ),
        args.out,
    )


def sql_command(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over the store's tables, views and functions."""
    catalog.register_store(spark, args.store, args.as_of)
    _write_output(spark.sql(args.statement), args.out)


def query_command(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    query = QUERIES[args.name]
    given = {
        name: value for name in ("as_of", "spends") if (value := getattr(args, name))
    }
    if unknown := sorted(given.keys() - inspect.signature(query).parameters):
        raise SystemExit(f"{args.name} does not take --{unknown[0].replace('_', '-')}")
    _write_output(query(spark, args.tables, **given), args.out)


def stream_command(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job until it is stopped."""
    landing = Landing(args.landing, args.format, args.bytes_per_batch)
    if args.end_of_input:
        if args.job != "fees":
            raise SystemExit("only fees holds rows back; use --once for the other jobs")
        finish_enrichment(spark, landing, args.location, args.checkpoint)
        return
    every = None if args.once else timedelta(seconds=args.every)
    options = (
        {"detect_bulletins": args.detect_bulletins} if args.job == "ingest" else {}
    )
    if args.job in ("first-seen", "late-links"):
        if not args.store:
            raise SystemExit(f"{args.job} needs --store")
        history = History.of_store(open_store(spark, args.store))
        if args.job == "first-seen":
            options["stored_txs"] = history.txs
        else:
            snapshot_unlinked_txs(history.txs, history.relations, args.location)
    STREAMS[args.job](
        spark, landing, args.location, args.checkpoint, every, **options
    ).awaitTermination()


def show_command(spark: SparkSession, args: Arguments) -> None:
    """Print the current rows of a streaming job's result. With --follow, print them again as the clock advances."""
    started = utc_now()
    first = as_of = args.as_of or started
    while True:
        _write_output(read_result(spark, args.result, args.location, as_of), None)
        if not args.follow:
            return
        print(flush=True)
        time.sleep(args.every)
        as_of = first + (utc_now() - started)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each sets `run` to its function."""
    parser = argparse.ArgumentParser(prog="blocklag", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")
    options = {
        "store": {"help": "the store's location"},
        "landing": {"help": "the folder in which raw inputs land"},
        "tables": {"help": "a folder of Parquet tables"},
        "dashboard": {"help": "where the dashboard's tables go"},
        "location": {
            "help": "the store, for ingest and refresh; otherwise where the job's tables go"
        },
        "checkpoint": {"help": "a shared folder for this job's progress"},
        "key": {"help": "avg_conf_time, conf_rates, every_histogram or latest"},
        "statement": {"help": "one SQL statement"},
        "name": {
            "choices": sorted(QUERIES),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "job": {"choices": list(STREAMS)},
        "result": {
            "choices": RESULT_NAMES,
            "type": lambda name: name.replace("-", "_"),
        },
        "dumps": {
            "help": "a folder with a text file, or a folder of them, named after each table"
        },
        "spends": {"help": "where the table of spends goes"},
        "rollups": {"help": "where the tables kept by day go"},
        "first_day": {"type": date.fromisoformat},
        "last_day": {"type": date.fromisoformat},
        "model": {"choices": learning.MODELS},
        "model_path": {"help": "where the model is saved; training needs a new folder"},
        "--landing": {
            "help": "the folder of raw inputs, to summarise their traffic too"
        },
        "--store": {
            "help": "the store that first-seen and late-links compare sightings with"
        },
        "--history": {"help": "a folder with the five tables to load"},
        "--format": {
            "choices": FORMATS,
            "default": "parquet",
            "help": "the format of the landed files",
        },
        "--as-of": {
            "type": _moment,
            "default": utc_now(),
            "help": "the moment to report on, in ISO 8601 (UTC)",
        },
        "--detect-bulletins": {
            "action": "store_true",
            "help": "recognise unlabelled bulletins by their outputs",
        },
        "--cascade": {"action": "store_true", "help": "delete the transactions too"},
        "--since-version": {
            "type": int,
            "default": 1,
            "help": "the version printed by the last clean-up",
        },
        "--out": {"help": "a new folder to write the rows to"},
        "--every": {
            "type": float,
            "default": REFRESH_PERIOD.total_seconds(),
            "help": "seconds between updates",
        },
        "--once": {"action": "store_true", "help": "handle what has landed, then stop"},
        "--end-of-input": {
            "action": "store_true",
            "help": "like --once, then emit the sightings that still wait",
        },
        "--follow": {
            "action": "store_true",
            "help": "keep showing the result until interrupted",
        },
        "--spends": {
            "help": "a table that the spends command made from the same transactions"
        },
        "--bytes-per-batch": {
            "type": int,
            "help": "the most to take from each input in one batch",
        },
    }

    def command(
        run: Callable[[SparkSession, Arguments], None], *names: str
    ) -> argparse.ArgumentParser:
        title = run.__name__.removesuffix("_command")
        subparser = commands.add_parser(
            title, help=run.__doc__, description=run.__doc__
        )
        for name in names:
            subparser.add_argument(name, **options[name])
        subparser.set_defaults(run=run)
        return subparser

    command(create_command, "store", "--history")
    command(import_command, "dumps", "store")
    command(export_command, "store", "dumps")
    command(ingest_command, "landing", "store", "--format", "--detect-bulletins")
    command(publish_command, "store", "--as-of")
    command(
        update_command, "landing", "store", "--format", "--as-of", "--detect-bulletins"
    )
    command(report_command, "store", "key")
    command(dashboard_command, "store", "dashboard")
    command(purge_command, "store", "--as-of", "--cascade")
    command(backfill_command, "landing", "store", "--format")
    command(repair_command, "landing", "store", "--format")
    command(spends_command, "tables", "spends")
    command(compact_command, "store")
    command(retired_command, "store", "--since-version")
    command(
        rollup_command,
        "store",
        "rollups",
        "first_day",
        "last_day",
        "--landing",
        "--format",
    )
    command(train_command, "model", "store", "model_path", "--as-of")
    command(score_command, "model", "store", "model_path", "--as-of", "--out")
    command(sql_command, "store", "statement", "--as-of", "--out")
    command(
        query_command, "name", "tables", "--as-of", "--spends", "--out"
    ).set_defaults(as_of=None)
    stream_options = (
        "--format",
        "--every",
        "--once",
        "--bytes-per-batch",
        "--store",
        "--detect-bulletins",
    )
    command(
        stream_command,
        "job",
        "landing",
        "location",
        "checkpoint",
        *stream_options,
        "--end-of-input",
    )
    command(
        show_command, "result", "location", "--as-of", "--follow", "--every"
    ).set_defaults(as_of=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, on the active session if there is one."""
    args = build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _moment(text: str) -> datetime:
    return to_utc(datetime.fromisoformat(text))


def _write_output(rows: DataFrame, out: str | None) -> None:
    if out:
        rows.write.parquet(out)
        return
    lines = hex_encode_binary_columns(rows).select(
        to_json(struct("*"), {**JSON_WRITE_OPTIONS, "ignoreNullFields": "false"})
    )
    for (line,) in lines.toLocalIterator():
        print(line)
