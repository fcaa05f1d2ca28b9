"""Run a corpus query on a folder of input tables and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from hazeline.llm import queries
from hazeline.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_grades,
        queries.line_dedup,
        queries.substring_dedup,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.secret_scan,
        queries.pseudonymized_texts,
        queries.license_scan,
        queries.source_mix,
        queries.nearest_vectors,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = ArgumentParser(prog="hazeline.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(args.master), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
