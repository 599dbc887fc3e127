"""Command-line interface with one subcommand per job. Exits with status 1 if the job fails."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.catalog import find_queries, parameters, parse_arguments
from playtally.errors import InputError, LoadError
from playtally.layout import OutputTables
from playtally.operators.cleaning import parse_plays
from playtally.operators.enrichment import get_matched_plays
from playtally.operators.kpis import KPIS, MEASURES_TABLE
from playtally.plans import (
    backfill,
    catalog_refresh,
    daily_etl,
    deliveries,
    erasure,
    processed,
    publish,
    refresh,
    store_load,
)
from playtally.plans.kpi_outputs import read_exports
from playtally.plans.remote_load import load_remote
from playtally.plans.table_import import import_delivery
from playtally.session import build_session
from playtally.sources import landing
from playtally.sources.inbox import Inbox
from playtally.sources.tables import read_inputs, read_table
from playtally.storage import paths, play_history
from playtally.storage.archive import archive_raw
from playtally.storage.clients import DynamoDbClient, ObjectStoreClient
from playtally.storage.scratch import materialize, new_scratch_path
from playtally.streaming import ingest, kpis, monitor, windows

log = logging.getLogger(__name__)

KPIS_BY_NAME = {kpi.name: kpi for kpi in KPIS}
STREAM_JOBS = {
    "ingest": ingest.IngestJob,
    "dedup": ingest.DedupJob,
    "genre-kpis": kpis.GenreKpiJob,
    "charts": kpis.ChartJob,
    "sessions": windows.SessionJob,
    "sliding-counts": windows.SlidingCountJob,
    "quality": monitor.QualityJob,
}


def _run_etl(spark: SparkSession, args: Namespace) -> None:
    """Write each source's processed table, six KPI tables and six keyed exports."""
    daily_etl.run_daily_etl(
        spark,
        args.data_root,
        args.output,
        run_date=args.run_date,
        run_id=args.run_id,
        one_row_per_key=args.one_row_per_key,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load one source's keyed exports into the output root's store or an external service."""
    if args.dynamodb is not None:
        client_factory = partial(DynamoDbClient.connect, args.dynamodb, args.region)
    elif args.object_store:
        client_factory = partial(
            ObjectStoreClient, paths.qualify_path(spark, args.object_store)
        )
    else:
        store_load.load_source(spark, args.output_root, args.source, args.delivery)
        return
    exports = read_exports(
        spark, OutputTables(args.output_root), [args.source], args.delivery
    )
    load_remote(spark, exports, client_factory, args.share)


def _read_kpi_items(spark: SparkSession, args: Namespace) -> None:
    """Read a KPI's items from the store, optionally filtered by key."""
    table = store_load.get_store_table(
        spark, OutputTables(args.output_root), KPIS_BY_NAME[args.kpi]
    )
    if not table.exists():
        raise InputError(f"nothing has been loaded into {table.path}")
    items_df = table.read()
    _save_or_show(
        items_df.where(items_df[table.key].isin(args.key)) if args.key else items_df,
        args,
    )


def _process_delivery(spark: SparkSession, args: Namespace) -> None:
    """Validate one delivery's files and columns, run the KPI job and archive the raw files."""
    retry = deliveries.Retry(args.retries, args.retry_delay)
    deliveries.run_delivery(spark, args.data_root, args.output, retry)


def _process_pending_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Validate, process and archive every pending delivery in a landing area."""
    retry = deliveries.Retry(args.retries, args.retry_delay)
    results_df = deliveries.run_landing_area(
        spark, args.landing_root, args.output_root, retry
    )
    results_df.show(results_df.count())
    if incomplete_count := results_df.where(
        results_df.status != deliveries.DONE
    ).count():
        raise InputError(f"{incomplete_count} deliveries did not get through")


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Compute KPIs across all sources, load them into the store and archive the raw files."""
    publish.publish_all_sources(spark, args.data_root, args.run_date, args.output)


def _archive_raw_files(spark: SparkSession, args: Namespace) -> None:
    """Move a data root's raw files to its archive."""
    archive_raw(spark, args.data_root)


def _refresh_kpis(spark: SparkSession, args: Namespace) -> None:
    """Add one delivery to the stored daily KPIs, recomputing only the affected days."""
    inputs = landing.read_data_root(spark, args.data_root).inputs
    outputs = OutputTables(args.output_root)
    affected_days = refresh.add_delivery(inputs, args.delivery, outputs)
    if args.store:
        refresh.refresh_store(spark, outputs, affected_days)


def _backfill_ranking(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range in a stored genre ranking."""
    plays_df, users_df, songs_df = read_inputs(spark, args.data_dir)
    if not paths.exists(spark, history_path := OutputTables(args.data_dir).clean_plays):
        log.warning(
            "%s was not filled by import, so all its plays are read", args.data_dir
        )
        in_range_df = parse_plays(plays_df).where(
            F.col("date").between(args.first, args.last)
        )
        play_history.write_history(
            in_range_df, history_path := new_scratch_path(spark, "clean-plays")
        )
    backfill.backfill(
        history_path, users_df, songs_df, args.table, args.first, args.last
    )


def _apply_songs_export(spark: SparkSession, args: Namespace) -> None:
    """Apply the current songs export to the stored KPIs, or build them on the first run."""
    inputs = read_inputs(spark, args.data_dir)
    outputs = OutputTables(args.output_root)
    if paths.exists(spark, outputs.kpi(MEASURES_TABLE)):
        catalog_refresh.apply_catalog_update(outputs.root, inputs.songs)
    else:
        catalog_refresh.build_with_catalog(inputs, outputs)


def _erase_deleted_users(spark: SparkSession, args: Namespace) -> None:
    """Erase accounts from a date-partitioned table if they are not in the latest users export."""
    closed_accounts = erasure.find_closed_accounts(
        read_table(spark, args.data_dir, "user_exports")
    )
    table = erasure.DatedTable.stored_at(spark, args.table)
    _save_or_show(erasure.erase_and_audit(table, closed_accounts).orderBy("date"), args)


def _import_delivery(spark: SparkSession, args: Namespace) -> None:
    """Import one delivery into the tables that queries read."""
    import_delivery(spark, args.data_root, args.delivery, args.data_dir)


def _run_streaming_job(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the play files that arrive in a data root."""
    job_class = STREAM_JOBS[args.job]
    export_names = [
        name
        for name in landing.EXPORTS
        if name in inspect.signature(job_class).parameters
    ]
    # Materialize to avoid reparsing in every batch, and because a delivery may replace the file.
    exports = {
        n: materialize(landing.read_export(spark, args.data_root, n))
        for n in export_names
    }
    inbox = Inbox(spark, args.data_root, args.format, args.files_per_batch)
    job = job_class(inbox, args.output_root, **exports)
    if args.every:
        job.follow(args.every)
    else:
        job.run()


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on a directory of tables."""
    _save_or_show(
        find_queries()[args.name](spark, args.data_dir, **args.arguments), args
    )


def _explore_delivery(spark: SparkSession, args: Namespace) -> None:
    """Show a delivery's plays that match a user and a song, with all joined attributes."""
    _save_or_show(
        get_matched_plays(landing.read_data_root(spark, args.data_root).inputs), args
    )


def _read_processed_day(spark: SparkSession, args: Namespace) -> None:
    """Read one day of a processed table."""
    _save_or_show(processed.read_processed_day(spark, args.table, args.day), args)


def _inspect_csv(spark: SparkSession, args: Namespace) -> None:
    """Print the inferred schema and the first rows of a CSV file."""
    df = spark.read.options(**landing.CSV_OPTIONS).csv(args.file, inferSchema=True)
    df.printSchema()
    df.show(args.rows)


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=False)


ARGUMENTS = {
    "data_root": {"help": "folder with raw_data/ and reference_data/"},
    "landing_root": {
        "help": "folder with one data root per delivery, named yyyy-mm-dd"
    },
    "output_root": {"help": "folder of the job's tables"},
    "data_dir": {"help": "folder of Parquet tables"},
    "table": {"help": "path of the stored table"},
    "file": {"help": "path of the file"},
    "name": {"help": "a name from the list command"},
    "job": {"choices": STREAM_JOBS},
    "kpi": {"choices": KPIS_BY_NAME},
    "source": {"type": int, "help": "number of the play source"},
    "delivery": {"type": date.fromisoformat, "help": "date of the delivery"},
    "day": {"type": date.fromisoformat},
    "first": {"type": date.fromisoformat, "help": "first day to rebuild"},
    "last": {"type": date.fromisoformat, "help": "last day to rebuild"},
    "--output": {"help": "folder of the job's tables (default: the data root)"},
    "--run-date": {
        "type": date.fromisoformat,
        "help": "processing date (default: today in UTC)",
    },
    "--run-id": {"help": "give the same one again to resume a stopped run"},
    "--one-row-per-key": {
        "action": "store_true",
        "help": "let no repeated id multiply plays",
    },
    "--store": {
        "action": "store_true",
        "help": "replace those days in the six keyed tables too",
    },
    "--retries": {"type": int, "default": deliveries.Retry.times},
    "--retry-delay": {
        "type": float,
        "default": deliveries.Retry.delay_seconds,
        "help": "seconds",
    },
    "--delivery": {
        "type": date.fromisoformat,
        "help": "which delivery of run-all to load",
    },
    "--dynamodb": {
        "metavar": "PREFIX",
        "help": "load the DynamoDB tables named PREFIX<kpi>",
    },
    "--region": {"help": "region of those tables"},
    "--object-store": {"metavar": "URI", "help": "store one object per item under URI"},
    "--share": {
        "type": float,
        "default": 1.0,
        "help": "share of the write capacity to use",
    },
    "--key": {
        "action": "append",
        "help": "a key such as rock#2024-06-25; may be repeated",
    },
    "--files-per-batch": {
        "type": int,
        "help": "work through a backlog in batches of this size",
    },
    "--format": {"choices": ("parquet", "csv"), "default": "parquet"},
    "--every": {
        "type": float,
        "metavar": "SECONDS",
        "help": "keep running and looking for files",
    },
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--save": {"metavar": "PATH", "help": "write all rows to a new Parquet table"},
    "--rows": {"type": int, "default": 20, "help": "rows to print"},
}
COMMANDS = {
    "etl": (_run_etl, "data_root --output --run-date --run-id --one-row-per-key"),
    "load": (
        _load,
        "output_root source --delivery --dynamodb --region --object-store --share",
    ),
    "items": (_read_kpi_items, "output_root kpi --key --save --rows"),
    "run": (_process_delivery, "data_root --output --retries --retry-delay"),
    "run-all": (
        _process_pending_deliveries,
        "landing_root output_root --retries --retry-delay",
    ),
    "publish": (_publish, "data_root --output --run-date"),
    "archive": (_archive_raw_files, "data_root"),
    "refresh": (_refresh_kpis, "data_root delivery output_root --store"),
    "backfill": (_backfill_ranking, "data_dir table first last"),
    "recatalog": (_apply_songs_export, "data_dir output_root"),
    "erase": (_erase_deleted_users, "data_dir table --save --rows"),
    "import": (_import_delivery, "data_root delivery data_dir"),
    "stream": (
        _run_streaming_job,
        "job data_root output_root --format --files-per-batch --every",
    ),
    "query": (_run_query, "name data_dir --set --save --rows"),
    "explore": (_explore_delivery, "data_root --save --rows"),
    "day": (_read_processed_day, "table day --save --rows"),
    "inspect": (_inspect_csv, "file --rows"),
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playtally", description="Listening analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(handler=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _print_queries() -> None:
    for name, query in sorted(find_queries().items()):
        options = "".join(
            f" [{option}={value}]" for option, value in parameters(query).items()
        )
        print(f"{name:32} {_get_docstring_summary(query)}{options}")


def _parse_query_arguments(
    parser: argparse.ArgumentParser, args: Namespace
) -> dict[str, object]:
    """Validate the query name and parse its arguments before starting a Spark session."""
    if not (query := find_queries().get(args.name)):
        parser.error(f"there is no query {args.name}; see the list command")
    try:
        return parse_arguments(query, args.set or ())
    except ValueError as error:
        parser.error(str(error))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_queries()
        return 0
    if args.command == "query":
        args.arguments = _parse_query_arguments(parser, args)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    try:
        args.handler(spark or build_session(), args)
    except (InputError, LoadError) as error:
        log.error("%s failed: %s", args.command, error, exc_info=error.__cause__)
        return 1
    return 0
