"""Command-line interface to run a job, predefined query or stream, or inspect a stored table."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wordfall.jobs.folders import count_lines, infer_folder_schema
from wordfall.jobs.ingest import load_json_folder
from wordfall.jobs.record_report import LAYOUTS, run_bulk_report, run_record_report
from wordfall.jobs.text_report import run_text_report
from wordfall.jobs.word_index import look_up
from wordfall.operators.geo.points import sites
from wordfall.operators.records.history import as_of
from wordfall.plans.inputs import catalog
from wordfall.plans.registry import QUERIES
from wordfall.session import create_session
from wordfall.sources.files import stream_deliveries, stream_lines
from wordfall.sources.store import TableStore
from wordfall.sources.tables import stream_table
from wordfall.streaming import locations, records, text

FOLDER_JOBS = {
    "text-report": run_text_report,
    "record-report": run_record_report,
    "load-json": load_json_folder,
}

FOLDER_SUMMARIES = {"count-lines": count_lines, "infer-schema": infer_folder_schema}

# Maps each sink table to its streaming job and the reader for its input folder.
STREAMS = {
    "word_counts": (text.start_word_counts, stream_lines),
    "anagram_groups": (text.start_anagram_groups, stream_lines),
    "frequent_bigrams": (
        text.start_frequent_bigrams,
        partial(stream_table, name="text_uploads"),
    ),
    "daily_words": (text.start_daily_words, partial(stream_table, name="corpus_lines")),
    "deliveries": (records.start_record_ingest, stream_deliveries),
    "fall_mass": (
        records.start_fall_mass,
        partial(stream_table, name="meteorite_updates"),
    ),
    "alerts": (
        records.start_coordinate_alerts,
        partial(stream_table, name="meteorite_updates"),
    ),
    "closest_pairs": (
        locations.start_closest_pairs,
        partial(stream_table, name="extra_locations"),
    ),
    "matches": (
        locations.start_location_matches,
        partial(stream_table, name="extra_locations"),
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _run_stream and (args.table == "matches") != bool(args.catalog):
        parser.error("the stream 'matches', and no other, takes --catalog")
    args.run(create_session(), args).show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.add_argument(
            "--rows", type=int, default=20, help="rows to print (default: 20)"
        )
        command.set_defaults(run=handler)
        return command

    for name, job in FOLDER_JOBS.items():
        command = add_command(name, _run_folder_job, job.__doc__.splitlines()[0])
        command.add_argument("input", help="folder of input files")
        command.add_argument("output", help="folder to write to")

    command = add_command(
        "bulk-report", _run_bulk_report, run_bulk_report.__doc__.splitlines()[0]
    )
    command.add_argument("input", help="the exported file, or a folder of them")
    command.add_argument(
        "layout", choices=LAYOUTS, help="one array per file, or JSON Lines"
    )
    command.add_argument("output", help="folder to write to")

    for name, summarize in FOLDER_SUMMARIES.items():
        command = add_command(name, _summarize_folder, summarize.__doc__)
        command.add_argument("input", help="folder of input files")

    command = add_command(
        "query", _run_query, "Run a ready-made query over the input tables."
    )
    command.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    command.add_argument("tables", help="folder of the input tables")
    command.add_argument(
        "--output", help="folder of a store to keep the whole result in"
    )

    command = add_command(
        "stream", _run_stream, "Keep a table current while input files arrive."
    )
    command.add_argument(
        "table", choices=STREAMS, metavar="table", help=", ".join(STREAMS)
    )
    command.add_argument("input", help="folder that the input files arrive in")
    command.add_argument("output", help="folder of the store to write to")
    command.add_argument(
        "--every", help='keep running and poll this often, as in "1 minute"'
    )
    command.add_argument(
        "--catalog", help="folder of the input tables to match locations against"
    )

    command = add_command(
        "show", _read_stored_table, "Print a stored table or a result of a report."
    )
    command.add_argument("store", help="folder of the store or report")
    command.add_argument("table", help="name of the table")

    command = add_command("look-up", _look_up_word, "Print the files that hold a word.")
    command.add_argument(
        "store", help="folder that the query inverted_index has written to"
    )
    command.add_argument("word", help="the word, in lower case")

    command = add_command(
        "as-of", _read_catalog_as_of, "Print the catalogue as it stood at a time."
    )
    command.add_argument(
        "store", help="folder that the query catalog_history has written to"
    )
    command.add_argument(
        "time", type=datetime.fromisoformat, help="such as 2024-03-01T12:00"
    )
    return parser


def _run_folder_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return FOLDER_JOBS[args.command](spark, args.input, args.output)


def _run_bulk_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return run_bulk_report(spark, args.input, args.layout, args.output)


def _summarize_folder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return FOLDER_SUMMARIES[args.command](spark, args.input)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = QUERIES[args.name]
    if "output" in inspect.signature(query).parameters:
        return query(spark, args.tables, output=args.output)
    result = query(spark, args.tables)
    return (
        TableStore(spark, args.output).publish(args.name, result)
        if args.output
        else result
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    start_query, read_stream = STREAMS[args.table]
    options = {"sites": sites(catalog(spark, args.catalog))} if args.catalog else {}
    if read_stream is stream_deliveries:
        options["folder"] = args.input
    store = TableStore(spark, args.output)
    start_query(
        read_stream(spark, args.input), store, args.every, **options
    ).awaitTermination()
    return store.read(args.table)


def _read_stored_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = TableStore(spark, args.store)
    if args.table in store:
        return store.read(args.table)
    return spark.read.parquet(f"{args.store}/{args.table}")


def _read_catalog_as_of(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return as_of(TableStore(spark, args.store).read("history"), args.time)


def _look_up_word(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return look_up(TableStore(spark, args.store), args.word)
