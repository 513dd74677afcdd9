"""Command-line interface: ``python -m martwright <command>``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession

from martwright.jobs.erasure import erase_deleted_users
from martwright.jobs.refresh import refresh_warehouse, get_row_counts
from martwright.jobs.touches import TARGET_FILE_BYTES
from martwright.jobs.users import ingest_table
from martwright.jobs.warehouse import Warehouse
from martwright.plans.marts import Marts
from martwright.queries.catalog import QUERIES
from martwright.session import build_session
from martwright.settings import Lookbacks, Settings
from martwright.sources.database import Database
from martwright.streaming import orders, spend, touches, traffic, users
from martwright.streaming.inbox import Inbox, run_streams

_STREAM_BUILDERS = {
    "touch_events": touches.stream_events,
    "hourly_touches": traffic.stream_hourly_touches,
    "browser_sessions": traffic.stream_sessions,
    "campaign_spend": spend.stream_campaign_spend,
    "user_history": users.stream_user_history,
    "refund_matches": orders.stream_refund_matches,
}
_LOOKUP_STREAM_BUILDERS = {
    "visit_fact": touches.stream_visit_fact,
    "orders": orders.stream_orders,
}
_APPEND_ONLY_TABLES = (
    "fact_user_log",
    "bronze_touch_log",
    "fact_subscription_order",
    "fact_marketing_order",
)
_QUERY_OPTIONS = ("warehouse", "settings", "run_times", "as_of", "since", "score_from")


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster configuration comes from spark-submit or Spark's defaults."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        print("\n".join(f"{name}: {query.__doc__}" for name, query in QUERIES.items()))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)
    options.run(SparkSession.getActiveSession() or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "martwright", description="A marketing and payments warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse_parser.add_argument(
        "--settings",
        type=Settings.from_file,
        default=Settings(),
        help="a JSON file of settings",
    )
    load_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    load_parser.add_argument(
        "--run-time",
        type=_parse_utc_timestamp,
        default="now",
        help="in UTC; give it again to resume a run",
    )
    load_parser.add_argument(
        "--full", action="store_true", help="ignore the look-backs and load all history"
    )

    subparser = subparsers.add_parser(
        "refresh",
        parents=[load_parser],
        help="load raw inputs through to the gold tables",
    )
    subparser.add_argument("--inputs", required=True, help="the folder of raw inputs")
    subparser.add_argument(
        "--stored-rates",
        action="store_true",
        help="read no quotes; book at the rates already stored",
    )
    subparser.set_defaults(run=_run_refresh)

    subparser = subparsers.add_parser(
        "erase",
        parents=[warehouse_parser],
        help="erase deleted users from bronze and gold",
    )
    subparser.add_argument(
        "--inputs",
        required=True,
        help="the folder of raw inputs, which tells who is deleted",
    )
    subparser.set_defaults(run=_run_erasure)

    subparser = subparsers.add_parser(
        "compact", parents=[warehouse_parser], help="merge a table's small files"
    )
    subparser.add_argument("table", choices=_APPEND_ONLY_TABLES)
    subparser.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size of a merged file",
    )
    subparser.set_defaults(run=_run_compaction)

    subparser = subparsers.add_parser(
        "extract",
        parents=[load_parser],
        help="load the product database's tables into bronze",
    )
    subparser.add_argument(
        "--connection",
        type=Path,
        required=True,
        help="a JSON file with the JDBC url and options",
    )
    subparser.set_defaults(run=_extract)

    subparser = subparsers.add_parser(
        "stream",
        parents=[warehouse_parser],
        help="process the files that have newly arrived",
    )
    subparser.add_argument(
        "name", choices=[*_STREAM_BUILDERS, *_LOOKUP_STREAM_BUILDERS]
    )
    subparser.add_argument(
        "--inbox",
        required=True,
        help="the folder in which files arrive, in a subfolder per input",
    )
    subparser.add_argument(
        "--inputs",
        help="the folder of raw inputs, for the streams that need its lookups",
    )
    subparser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    subparser.add_argument(
        "--partitions",
        type=int,
        help="partitions of the stream's state; by default one per core",
    )
    subparser.add_argument(
        "--every",
        help="keep running, and look for new files this often, as in '1 minute'",
    )
    subparser.set_defaults(run=_run_streams)

    subparser = subparsers.add_parser("query", help="run a ready-made query")
    subparser.add_argument("name", choices=QUERIES, metavar="name")
    subparser.add_argument("--inputs", required=True, help="the folder of raw inputs")
    subparser.add_argument(
        "--warehouse", help="answer a report from this warehouse's stored tables"
    )
    subparser.add_argument(
        "--settings", type=Settings.from_file, help="a JSON file of settings"
    )
    subparser.add_argument(
        "--run-times",
        type=_parse_utc_timestamp,
        nargs="+",
        help="when a load's successive runs take place",
    )
    subparser.add_argument(
        "--as-of", type=date.fromisoformat, help="the day from which look-backs count"
    )
    subparser.add_argument(
        "--since", type=date.fromisoformat, help="the first day to cover"
    )
    subparser.add_argument(
        "--score-from",
        type=date.fromisoformat,
        help="the first day that a model scores",
    )
    subparser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, some rows are shown",
    )
    subparser.set_defaults(run=_run_query)
    return parser


def _parse_utc_timestamp(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp).replace(
        tzinfo=None, microsecond=0
    )


def _resolve_settings(options: argparse.Namespace) -> Settings:
    if not options.full:
        return options.settings
    tables = tuple(
        replace(layout, lookback=None) for layout in options.settings.further_tables
    )
    return replace(
        options.settings, lookbacks=Lookbacks.unlimited(), further_tables=tables
    )


def _run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = _resolve_settings(options)
    load_rates = not options.stored_rates
    warehouse = refresh_warehouse(
        spark,
        options.inputs,
        options.warehouse,
        options.run_time,
        settings,
        load_rates=load_rates,
    )
    get_row_counts(warehouse).orderBy("layer", "table_name").show(truncate=False)


def _run_erasure(spark: SparkSession, options: argparse.Namespace) -> None:
    counts_df = erase_deleted_users(
        spark, options.inputs, options.warehouse, options.settings
    )
    counts_df.orderBy("table_name").show(truncate=False)


def _run_compaction(spark: SparkSession, options: argparse.Namespace) -> None:
    table = getattr(
        Warehouse(spark, options.warehouse, options.settings), options.table
    )
    print(f"Merged the files of {len(table.compact(options.target_bytes))} partitions")


def _extract(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = _resolve_settings(options)
    warehouse = Warehouse(spark, options.warehouse, settings)
    jdbc_options = json.loads(options.connection.read_text(encoding="utf-8"))
    database = Database(spark, jdbc_options.pop("url"), jdbc_options)
    for layout in (*settings.extracts, *settings.further_tables):
        since = settings.lookback_of(layout).first_day(options.run_time.date())
        ingest_table(warehouse, database.read(layout), layout, since, options.run_time)


def _run_streams(spark: SparkSession, options: argparse.Namespace) -> None:
    inbox = Inbox(spark, options.inbox, options.files_per_batch)
    warehouse = Warehouse(spark, options.warehouse, options.settings)
    if options.name in _STREAM_BUILDERS:
        streams = _STREAM_BUILDERS[options.name](inbox, warehouse)
    elif options.inputs:
        streams = _LOOKUP_STREAM_BUILDERS[options.name](
            inbox, warehouse, Marts.of(spark, options.inputs)
        )
    else:
        raise SystemExit(f"The stream {options.name} needs --inputs for its lookups")
    run_streams(spark, streams, options.partitions, options.every)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    query_kwargs = {
        name: value for name in _QUERY_OPTIONS if (value := getattr(options, name))
    }
    if unsupported := sorted(
        query_kwargs.keys() - inspect.signature(query).parameters.keys()
    ):
        raise SystemExit(
            f"The query {options.name} takes no --{unsupported[0].replace('_', '-')}"
        )
    result_df = query(spark, options.inputs, **query_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
