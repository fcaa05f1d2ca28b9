"""Run a query, a batch job or a stream on a directory of input tables."""

import inspect
import logging
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hazeline.commands import JOBS, STREAMS, Workspace
from hazeline.config import HOLDOUT_FROM, RECENT_SINCE
from hazeline.plans import dashboard, models
from hazeline.queries.index import all_queries
from hazeline.schemas import RAW_AIR
from hazeline.session import build_session
from hazeline.sources.loads import compact
from hazeline.sources.store import Store

# Exit code for a job that completed but failed its data tests.
TESTS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "run" and args.name == "export_dump" and not args.dump:
        parser.error("export_dump needs --dump")
    if args.command == "query":
        accepted_params = inspect.signature(all_queries()[args.name]).parameters
        for option in _query_options(args).keys() - accepted_params.keys():
            parser.error(f"{args.name} does not take --{option.replace('_', '-')}")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("hazeline").setLevel(logging.INFO)
    return args.handler(build_session(args.master, dict(args.conf)), args) or 0


def _run_query(spark: SparkSession, args: Namespace) -> None:
    _output_result(
        all_queries()[args.name](spark, args.data, **_query_options(args)), args
    )


def _run_job(spark: SparkSession, args: Namespace) -> int:
    store = Store(spark, args.store)
    work = Workspace(spark, args.data, store, args.dump, args.since, args.holdout_from)
    tests_passed = JOBS[args.name](work)
    if args.database:
        serving_tables = set(store.snapshot()) & {
            *models.STORED_MODELS,
            *dashboard.TABLES,
        }
        store.register_in_catalog(args.database, serving_tables)
    return TESTS_FAILED if tests_passed is False else 0


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    trigger_interval = None if args.every is None else timedelta(seconds=args.every)
    store = Store(spark, args.store)
    work = Workspace(
        spark,
        args.data,
        store,
        every=trigger_interval,
        files_per_batch=args.files_per_batch,
    )
    STREAMS[args.name](work).awaitTermination()


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    store = Store(spark, args.store)
    store.register_views()
    if {RAW_AIR, models.DAILY} <= set(store.snapshot()):
        models.publish_models(store.read(RAW_AIR), store)
    _output_result(spark.sql(args.statement), args)


def _compact_tables(spark: SparkSession, args: Namespace) -> None:
    with Store(spark, args.store).commit() as commit:
        for table in args.tables or commit:
            compact(commit, table)


def _query_options(args: Namespace) -> dict:
    options = {"as_of": args.as_of, "cities": args.cities}
    return {name: value for name, value in options.items() if value is not None}


def _output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=40)


def _build_parser() -> ArgumentParser:
    session, data, store, output = (ArgumentParser(add_help=False) for _ in range(4))
    session.add_argument("--master", help="Spark master, unless spark-submit sets it")
    session.add_argument(
        "--conf", action="append", default=[], type=_parse_setting, metavar="NAME=VALUE"
    )
    data.add_argument("--data", required=True, help="folder of input tables")
    store.add_argument(
        "--store", required=True, help="folder in which results are kept"
    )
    output.add_argument(
        "--output", help="write Parquet into this new folder instead of printing"
    )
    output.add_argument("--rows", type=int, default=20, help="rows to print")

    parser = ArgumentParser(prog="hazeline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, handler: Callable, *parents: ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=summary, parents=[*parents, session]
        )
        subparser.set_defaults(handler=handler)
        return subparser

    query = _add_name_argument(
        all_queries(),
        add_command("query", "compute one result", _run_query, data, output),
    )
    query.add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC time of the catalog"
    )
    query.add_argument("--cities", nargs="*", help="the cities of city_series")

    run = _add_name_argument(
        JOBS, add_command("run", "run a batch job", _run_job, data, store)
    )
    run.add_argument("--dump", help="file or folder of dump text")
    run.add_argument(
        "--database", help="metastore database in which to show models and panels"
    )
    parse_date = date.fromisoformat
    run.add_argument(
        "--since",
        type=parse_date,
        default=RECENT_SINCE,
        help="first day on the dashboard",
    )
    run.add_argument(
        "--holdout-from",
        type=parse_date,
        default=HOLDOUT_FROM,
        help="first held-out day",
    )

    stream = _add_name_argument(
        STREAMS, add_command("stream", "run a streaming job", _run_stream, data, store)
    )
    stream.add_argument(
        "--every", type=float, help="keep running, with seconds between batches"
    )
    stream.add_argument("--files-per-batch", type=int, help="limit the size of a batch")

    sql = add_command("sql", "query a store's tables", _run_sql, store, output)
    sql.add_argument("statement")

    compact = add_command(
        "compact", "merge the loads of tables into one folder", _compact_tables, store
    )
    compact.add_argument("tables", nargs="*", help="by default, all")
    return parser


def _add_name_argument(
    functions: dict[str, Callable], parser: ArgumentParser
) -> ArgumentParser:
    """Add a positional argument that selects one of ``functions``, and list them in the help."""
    summaries = {
        name: inspect.getdoc(f).splitlines()[0] for name, f in functions.items()
    }
    parser.add_argument(
        "name", choices=functions, metavar="NAME", help="one of those below"
    )
    parser.epilog = "\n".join(
        f"  {name:<32}{summary}" for name, summary in summaries.items()
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value
