"""Run one text operator on a folder of Parquet tables and store its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from parcelpace.llm import queries
from parcelpace.session import build_session

_JOBS = (
    queries.page_texts,
    queries.quality_scores,
    queries.deduplicated_lines,
    queries.near_duplicates,
    queries.benchmark_leaks,
    queries.piece_encodings,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m parcelpace.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "tables", help="folder of documents, labels, benchmark or pages"
        )
        subparser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    args.job(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
