"""Clean retail order files, publish their star schema, report on sales and segment customers."""

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict
from itertools import product
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillroll import __version__
from tillroll.catalog import (
    is_streaming,
    discover_queries,
    get_description,
    is_stateful,
)
from tillroll.jobs import (
    analysis,
    cleaning,
    evolving,
    mart,
    refresh,
    reporting,
    segmentation,
)
from tillroll.operators.cleaning import FENCE_FACTOR
from tillroll.plans.customers.model import SEED, SEGMENTS
from tillroll.scratch import disposable_scratch
from tillroll.session import build_session, tune_shuffle_partitions
from tillroll.sources import files
from tillroll.sources.cleaned import read_cleaned
from tillroll.sources.database import CONNECTIONS, Database, open_database
from tillroll.sources.schemas import ORDER_HEADER, TABLE_TYPES
from tillroll.sources.tables import save_table, table_path
from tillroll.streaming import landing
from tillroll.streaming.runner import INTERVAL_SETTING

MAX_DISPLAY_WIDTH = 60

Command = Callable[[SparkSession, Namespace], Mapping[str, DataFrame]]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and show the first rows of each DataFrame it returns."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    queries = discover_queries()
    if options.command == "list":
        for name, query in queries.items():
            print(
                f"{name:30}{'*' if is_stateful(query) else ' '} {get_description(query)}"
            )
        return
    if options.command == "query":
        if options.name not in queries:
            parser.error(
                f"there is no query {options.name}; 'tillroll list' names them all"
            )
        if options.folder and not is_stateful(queries[options.name]):
            parser.error(f"{options.name} keeps no tables; --output saves its result")
        if options.every and not (
            is_streaming(queries[options.name]) and options.folder
        ):
            parser.error("--every needs a stream, and a --folder to keep its tables in")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    trigger_conf = (
        {INTERVAL_SETTING: f"{options.every} seconds"} if options.every else {}
    )
    spark = build_session(dict(options.conf) | trigger_conf)
    tune_shuffle_partitions(
        spark, files.total_bytes(spark, getattr(options, options.input))
    )
    try:
        with disposable_scratch(spark):
            for title, df in options.run(spark, options).items():
                print(title)
                df.show(options.rows, MAX_DISPLAY_WIDTH)
    except (AnalysisException, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"tillroll: {str(error).strip().splitlines()[0]}\n")


def _clean(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Clean the order CSV files and write them to a Parquet table."""
    report = cleaning.clean_orders(
        spark,
        options.csv_files,
        options.target,
        strict_dates=options.strict_dates,
        fence_factor=options.fence_factor,
    )
    print(json.dumps(asdict(report), indent=2))
    return {"cleaned": read_cleaned(spark, options.target)}


def _refresh(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Refresh the cleaned table, star schema and reports, resuming any interrupted run."""
    executed_stages = refresh.refresh(spark, options.csv_files, options.target)
    print(f"stages run: {', '.join(executed_stages) or 'none'}")
    return {}


def _land(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Append the CSV files that have arrived since the last run to a typed table."""
    header = options.header.split(",") if options.header else ORDER_HEADER
    landed_df = landing.land_order_files(
        spark, options.csv_files, options.target, header=header
    )
    return {
        "landed files": landing.summarize_landed_files(landed_df).orderBy("file_name")
    }


def _collect(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Load new CSV files into a single deduplicated table, with schema evolution."""
    return {
        "records": evolving.load_evolving_files(
            spark, options.csv_files, options.target
        )
    }


def _analyse(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Build the data mart, data profile, sales reports and customer segments."""
    with _connect_database(spark, options) as database:
        result = analysis.analyse(spark, options.cleaned, options.target, database)
    outputs = {
        "profile": result.profile,
        "reports": result.reports,
        "segments": result.segments,
    }
    return {
        f"{group}/{name}": df
        for group in outputs
        for name, df in outputs[group].items()
    }


def _mart(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Publish the order lines and their star schema to a database, and validate the load."""
    with _connect_database(spark, options) as database:
        columns_df = mart.build_mart(spark, options.cleaned, database, options.folder)
    return {"mart": columns_df.orderBy("table_name", "column_name")}


def _report(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Save the seven sales reports."""
    return reporting.report_sales(spark, options.cleaned, options.target)


def _segment(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Segment customers and assign a marketing strategy to each segment."""
    return segmentation.segment_customers(
        spark,
        options.cleaned,
        options.target,
        options.segments,
        options.seed,
        not options.plain,
    )


def _sql(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Run SQL over the views cust_dim, product_dim, loc_dim, time_dim and fact_trans."""
    if options.output:
        files.require_disjoint_paths(spark, options.cleaned, options.output)
    return _output_result(
        reporting.ask(spark, options.cleaned, options.statement), options
    )


def _query(spark: SparkSession, options: Namespace) -> Mapping[str, DataFrame]:
    """Run a named query over the standard tables in a data directory."""
    for target, table in product(
        filter(None, [options.folder, options.output]), TABLE_TYPES
    ):
        files.require_disjoint_paths(spark, table_path(options.data_dir, table), target)
    kwargs = {"folder": options.folder} if options.folder else {}
    return _output_result(
        discover_queries()[options.name](spark, options.data_dir, **kwargs), options
    )


def _output_result(df: DataFrame, options: Namespace) -> Mapping[str, DataFrame]:
    return {"result": save_table(df, options.output) if options.output else df}


def _connect_database(
    spark: SparkSession, options: Namespace
) -> AbstractContextManager[Database]:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else None
    )
    return open_database(spark, options.database, properties, options.connections)


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    positional_help = {
        "csv_files": "an order CSV file, or a folder of them",
        "cleaned": "the cleaned Parquet table",
        "target": "the folder for the output",
        "statement": "a Spark SQL statement",
        "name": "the name of the query",
        "data_dir": "the folder with the standard tables",
    }

    def add_command(name: str, handler: Command, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        (input_arg,) = set(positionals) & {"csv_files", "cleaned", "data_dir"}
        subparser.set_defaults(run=handler, input=input_arg, every=None)
        for positional in positionals:
            subparser.add_argument(positional, help=positional_help[positional])
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows to show of each table"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark NAME=VALUE setting",
        )
        return subparser

    clean_parser = add_command("clean", _clean, "csv_files", "target")
    clean_parser.add_argument(
        "--strict-dates", action="store_true", help="fail on an unreadable date"
    )
    clean_parser.add_argument(
        "--fence-factor",
        type=float,
        default=FENCE_FACTOR,
        help="keep amounts within this many interquartile ranges of the quartiles",
    )
    add_command("refresh", _refresh, "csv_files", "target")
    land_parser = add_command("land", _land, "csv_files", "target")
    land_parser.add_argument(
        "--header", help="the files' first line, if it isn't the standard one"
    )
    add_command("collect", _collect, "csv_files", "target")
    analyse_parser = add_command("analyse", _analyse, "cleaned", "target")
    mart_parser = add_command("mart", _mart, "cleaned")
    mart_parser.add_argument(
        "--folder", help="where to keep the tables' schemas as read back"
    )
    for jdbc_parser in analyse_parser, mart_parser:
        jdbc_parser.add_argument("--database", help="the JDBC URL of the mart")
        jdbc_parser.add_argument(
            "--properties", type=Path, help="a JSON file of JDBC properties"
        )
        jdbc_parser.add_argument(
            "--connections", type=int, default=CONNECTIONS, help="per table"
        )
    add_command("report", _report, "cleaned", "target")
    segment_parser = add_command("segment", _segment, "cleaned", "target")
    segment_parser.add_argument(
        "--segments", type=int, default=SEGMENTS, help="how many to form"
    )
    segment_parser.add_argument(
        "--seed", type=int, default=SEED, help="picks the starting centres"
    )
    segment_parser.add_argument(
        "--plain", action="store_true", help="count lines, not pairs of lines"
    )
    query_parser = add_command("query", _query, "name", "data_dir")
    query_parser.add_argument(
        "--folder", help="where the query keeps its tables from run to run"
    )
    for streaming_parser in land_parser, query_parser:
        streaming_parser.add_argument(
            "--every",
            type=int,
            metavar="SECONDS",
            help="keep a stream running, at this interval",
        )
    for output_parser in query_parser, add_command("sql", _sql, "cleaned", "statement"):
        output_parser.add_argument(
            "--output", help="replace this Parquet folder with the whole result"
        )
    subparsers.add_parser(
        "list", help="Name the queries; those marked * take --folder."
    )
    return parser
