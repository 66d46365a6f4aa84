"""Command-line interface: `python -m voltloom <command>`."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from voltloom.exports import passes
from voltloom.exports.archive import Archive
from voltloom.exports.csv_files import ExportFolder
from voltloom.exports.ledger import open_ledger_table
from voltloom.exports.reconcile import reconcile
from voltloom.operators.staging import scratch_scope
from voltloom.plans.frame.assembly import LAYOUTS
from voltloom.plans.lab import Lab
from voltloom.registry import discover_queries
from voltloom.session import build_session, build_local_session
from voltloom.sources.databases import FolderDatabases, Landing
from voltloom.sources.dumps import DumpLoader
from voltloom.sources.jdbc import Connection
from voltloom.sources.parquet import read_parquet
from voltloom.sources.reading_store import merge_first_values, open_readings_table
from voltloom.sources.schemas import SCHEMAS
from voltloom.sources.server import CyclerServer, ServerTables
from voltloom.sources.tables import Tables, read_table
from voltloom.streaming import channels, frames, overheating, steps

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_MONITORS = {
    "readings": channels.DeduplicatedReadings,
    "board": channels.LatestChannelReadings,
    "statistics": channels.WindowStatistics,
    "sessions": channels.LoggingSessions,
    "steps": steps.StepLog,
    "overheating": overheating.OverheatAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("voltloom").setLevel(logging.INFO)
    spark = (
        build_local_session(arguments.cores)
        if arguments.cores
        else SparkSession.getActiveSession()
    )
    arguments.run(spark or build_session(), arguments)


def _run_export(spark: SparkSession, arguments: Arguments) -> None:
    run_pass = _select_export_pass(arguments)
    folder = ExportFolder(spark, arguments.output)
    ledger_table = open_ledger_table(
        spark, arguments.ledger, start_from=arguments.import_ledger
    )
    pass_times = passes.pass_times(arguments.interval, arguments.passes, arguments.now)
    for report in passes.poll(
        lambda: _open_tables(spark, arguments),
        folder,
        ledger_table,
        pass_times,
        run_pass,
    ):
        log.info("pass done: %s", dict(report.groupBy("status").count().collect()))


def _select_export_pass(arguments: Arguments) -> passes.Pass:
    if not arguments.pending_only:
        layout = LAYOUTS[arguments.layout]
        return partial(
            passes.export_changed, layout=layout, summaries=arguments.summaries
        )
    if arguments.summaries or arguments.layout != "standard":
        raise SystemExit(
            "the older rules know only the standard layout, without summaries"
        )
    return passes.export_pending


def _run_reconcile(spark: SparkSession, arguments: Arguments) -> None:
    lab = Lab(_open_tables(spark, arguments), _resolve_now(arguments))
    report = reconcile(
        lab, ExportFolder(spark, arguments.output), LAYOUTS[arguments.layout]
    )
    log.info("repaired %d exports", report.where("repaired").count())
    if arguments.report is not None:
        report.write.parquet(arguments.report)


def _run_stream(spark: SparkSession, arguments: Arguments) -> None:
    def open_catalog() -> Lab:
        catalog_dir = arguments.catalog or arguments.input
        return Lab.open(spark, catalog_dir, _resolve_now(arguments), arguments.exclude)

    if arguments.job == "exports":
        output_dir = arguments.output or f"{arguments.state}/exports"
        job = frames.LiveExports(spark, arguments.state, open_catalog, output_dir)
    elif arguments.job == "summaries":
        job = frames.LiveSummaries(spark, arguments.state, open_catalog)
    else:
        job = _MONITORS[arguments.job](spark, arguments.state)
    input_streams = Tables.arriving_in(
        spark, arguments.input, arguments.files_per_batch
    )
    job.start(
        input_streams, None if arguments.once else arguments.interval
    ).awaitTermination()


def _run_archive(spark: SparkSession, arguments: Arguments) -> None:
    Archive(spark, arguments.output).replace(
        Lab(_open_tables(spark, arguments), _resolve_now(arguments))
    )


def _run_gather(spark: SparkSession, arguments: Arguments) -> None:
    run_windows = read_table(spark, arguments.input, "run_windows")
    source = FolderDatabases(spark, arguments.databases)
    Landing(spark, arguments.output).gather(run_windows, source).show(truncate=False)


def _run_ingest(spark: SparkSession, arguments: Arguments) -> None:
    loader = DumpLoader(spark, arguments.output)
    with scratch_scope(spark):
        loader.load(arguments.input, arguments.multi_line)
    log.info(
        "loaded: %s", dict(loader.report().groupBy("verdict").sum("n_rows").collect())
    )


def _run_merge(spark: SparkSession, arguments: Arguments) -> None:
    schema = SCHEMAS["readings"]
    incoming_df = read_parquet(spark, arguments.input, schema).select(*schema.names)
    merge_first_values(open_readings_table(spark, arguments.output), incoming_df)


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    query = discover_queries()[arguments.name]
    now_kwargs = (
        {"now": _resolve_now(arguments)}
        if "now" in inspect.signature(query).parameters
        else {}
    )
    result_df = query(spark, arguments.input, **now_kwargs, **arguments.options)
    if arguments.output is None:
        result_df.show(truncate=False)
    else:
        result_df.write.parquet(arguments.output)


def _resolve_now(arguments: Arguments) -> int:
    return int(time.time()) if arguments.now is None else arguments.now


def _open_tables(spark: SparkSession, arguments: Arguments) -> Tables:
    if not arguments.input.startswith("jdbc:"):
        return Lab.open(spark, arguments.input, excluded=arguments.exclude).tables
    if arguments.catalog_db is None:
        raise SystemExit("reading from a server needs --catalog-db")
    jdbc_properties = json.loads(arguments.login.read_text()) if arguments.login else {}
    server = CyclerServer(
        spark, Connection(arguments.input, jdbc_properties), arguments.existing
    )
    return ServerTables(server, arguments.catalog_db, arguments.exclude or ())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "voltloom", description="Battery-cycler data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--cores", type=int, help="run on this machine alone, with these cores"
        )
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    input_help = (
        "folder of tables, or a JDBC URL with {db} in place of the database name"
    )
    export_options = {
        "input": input_help,
        "output": "folder of the CSV exports",
        "ledger": "its saved ledger",
    }
    export_parser = add_command(
        "export", _run_export, "export new and changed units once", **export_options
    )
    export_parser.set_defaults(passes=1, interval=0)
    poll_parser = add_command(
        "poll",
        _run_export,
        "keep exports current with repeated passes",
        **export_options,
    )
    poll_parser.add_argument(
        "--passes", type=int, help="how many passes (default: no end)"
    )
    _add_interval_option(poll_parser)
    for subparser in (export_parser, poll_parser):
        subparser.add_argument(
            "--import-ledger", help="Parquet table to start a missing ledger from"
        )
        subparser.add_argument(
            "--pending-only", action="store_true", help="follow the older rules"
        )
        subparser.add_argument(
            "--summaries", action="store_true", help="export cycle summaries too"
        )
    reconcile_parser = add_command(
        "reconcile",
        _run_reconcile,
        "repair exports that differ",
        input=input_help,
        output=export_options["output"],
    )
    reconcile_parser.add_argument(
        "--report", help="new folder for a table of all differences"
    )
    for subparser in (export_parser, poll_parser, reconcile_parser):
        subparser.add_argument(
            "--layout", choices=LAYOUTS, default="standard", help="of the series"
        )
    archive_parser = add_command(
        "archive",
        _run_archive,
        "archive all runs",
        input=input_help,
        output="the archive",
    )
    for subparser in (export_parser, poll_parser, reconcile_parser, archive_parser):
        _add_work_list_options(subparser)
        subparser.add_argument(
            "--catalog-db", help="the server's database with the catalog"
        )
        subparser.add_argument(
            "--existing", nargs="+", help="its result databases, if some are gone"
        )
        subparser.add_argument(
            "--login", type=Path, help="JSON file of JDBC properties"
        )

    gather_options = {
        "databases": "copied result databases",
        "output": "the landed tables",
    }
    add_command(
        "gather",
        _run_gather,
        "combine the result databases",
        input="the catalog",
        **gather_options,
    )
    ingest_parser = add_command(
        "ingest", _run_ingest, "load reading dumps", input="CSV dumps", output="tables"
    )
    ingest_parser.add_argument(
        "--multi-line", action="store_true", help="allow line breaks in quotes"
    )
    add_command(
        "merge",
        _run_merge,
        "upsert readings",
        input="a Parquet delivery",
        output="the store",
    )
    stream_options = {
        "input": "folder of growing tables",
        "state": "folder for progress and results",
    }
    _add_stream_options(
        add_command("stream", _run_stream, "run a streaming job", **stream_options)
    )
    _add_query_options(
        add_command("query", _run_query, "run a named query", input="folder of tables")
    )
    return parser


def _add_interval_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--interval",
        type=int,
        default=passes.POLL_SECONDS,
        help="seconds (default: %(default)s)",
    )


def _add_now_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--now", type=int, help="epoch seconds to use instead of the clock"
    )


def _add_work_list_options(parser: argparse.ArgumentParser) -> None:
    _add_now_option(parser)
    parser.add_argument(
        "--exclude", nargs="*", help="test names, in place of the stored list"
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("job", choices=["exports", "summaries", *_MONITORS])
    parser.add_argument(
        "--catalog", help="folder of the catalog tables (default: the input)"
    )
    parser.add_argument(
        "--output", help="folder of the CSV exports (default: under the state)"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop when the input is used up"
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="most files of a table in one batch"
    )
    _add_interval_option(parser)
    _add_work_list_options(parser)


def _add_query_options(parser: argparse.ArgumentParser) -> None:
    queries = discover_queries()
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}: {query.__doc__}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of those below"
    )
    parser.add_argument(
        "--output", help="new folder for the result (default: print some rows)"
    )
    parser.add_argument(
        "--options", type=json.loads, default={}, help="its parameters as JSON"
    )
    _add_now_option(parser)
