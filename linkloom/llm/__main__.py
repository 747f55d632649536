"""Run one corpus job: ``python -m linkloom.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linkloom.llm import queries
from linkloom.runtime.files import publishing
from linkloom.runtime.session import build_session
from linkloom.runtime.workspace import scratch_scope

JOBS = (
    queries.toxicity_scores,
    queries.piece_encodings,
    queries.repeated_line_report,
    queries.repeated_passage_report,
    queries.near_copies,
    queries.page_texts,
    queries.packed_pieces,
    queries.exact_copies,
    queries.secret_spans,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its output to a new Parquet table."""
    parser = argparse.ArgumentParser(
        prog="python -m linkloom.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.add_argument("data_dir", help="folder of the corpus tables")
        subparser.add_argument(
            "output", help="folder for the result; it must not exist"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"linkloom {args.job.__name__}"
    )
    with publishing(spark, args.output) as staging_path, scratch_scope(spark):
        args.job(spark, args.data_dir).write.parquet(staging_path)


if __name__ == "__main__":
    main()
