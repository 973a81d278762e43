"""Run a ready-made corpus query over a folder of tables, and write its result as a new table."""

import argparse

from shoplens.llm import queries
from shoplens.session import create_job_session
from shoplens.storage import store

_QUERIES = (
    queries.license_scan,
    queries.benchmark_contamination,
    queries.line_dedup,
    queries.quality_verdicts,
    queries.language_predictions,
    queries.packed_pieces,
    queries.simhash_components,
    queries.formatted_chats,
    queries.document_shards,
    queries.repeated_substrings,
    queries.repeated_windows,
    queries.collocations,
    queries.hard_negatives,
)


def main() -> None:
    parser = argparse.ArgumentParser(prog="shoplens.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__.replace("``", "")
        )
        subparser.add_argument("data_dir")
        subparser.add_argument("output")
        subparser.set_defaults(query=query)
    args = parser.parse_args()
    spark = create_job_session(f"shoplens {args.query.__name__}")
    store(args.query(spark, args.data_dir), args.output).show(truncate=40)


if __name__ == "__main__":
    main()
