"""CLI to ``rank`` a text dump, ``run`` a batch job, or ``stream`` from an input directory."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linkloom.defaults import BETA, ITERATIONS, TOP_K
from linkloom.jobs import Job, discover_jobs
from linkloom.plans.top_pages import (
    VARIANT_FOLDERS,
    publish_both_variants,
    publish_top_pages,
)
from linkloom.runtime.files import require_path_absent
from linkloom.runtime.session import build_session
from linkloom.runtime.workspace import scratch_scope
from linkloom.sources.dump import TextDump
from linkloom.sources.store import GraphStore
from linkloom.streaming.link_files import LinkFileIngestJob
from linkloom.streaming.live_graph import InlinkCountsJob, LiveTopPagesJob
from linkloom.streaming.monitors import (
    HourlyChangesJob,
    LinkBurstsJob,
    RevertedLinksJob,
)

log = logging.getLogger("linkloom")

STREAMS = {
    "link_lines": LinkFileIngestJob,
    "hourly_changes": HourlyChangesJob,
    "reverted_links": RevertedLinksJob,
    "link_bursts": LinkBurstsJob,
    "inlink_counts": InlinkCountsJob,
    "top_pages": LiveTopPagesJob,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Errors are printed to stderr."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.DEBUG if arguments.verbose else logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"linkloom {arguments.command}"
        )
        with scratch_scope(spark):
            arguments.handler(spark, arguments)
    except Exception as error:
        log.debug("the command failed", exc_info=True)
        print(f"linkloom: error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each job's keyword-only parameters become its CLI options."""
    parser = argparse.ArgumentParser(
        prog="linkloom", description="Link analysis on Apache Spark."
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log the traceback of a failure"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    rank_parser = subparsers.add_parser(
        "rank", help="report the best pages of a link and a title file"
    )
    rank_parser.add_argument(
        "links", help="file, folder or glob of 'source: target ...' lines"
    )
    rank_parser.add_argument(
        "titles", help="file, folder or glob of titles; line n names page n"
    )
    rank_parser.add_argument(
        "output", help="folder for the report, or for both in A and B"
    )
    rank_parser.add_argument(
        "--variant", choices=["both", *VARIANT_FOLDERS], default="both"
    )
    rank_parser.add_argument("--iterations", type=int, default=ITERATIONS)
    rank_parser.add_argument(
        "--beta", type=float, default=BETA, help="probability of following a link"
    )
    rank_parser.add_argument("--k", type=int, default=TOP_K, help="pages in a report")
    rank_parser.add_argument(
        "--quarantine", help="new folder for the malformed link lines"
    )
    rank_parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed link line"
    )
    rank_parser.set_defaults(handler=_rank)

    run_parser = subparsers.add_parser("run", help="run a job on a folder of input")
    job_subparsers = run_parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        _add_job_arguments(
            job_subparsers.add_parser(name, **_get_help_kwargs(job)), job
        )

    stream_parser = subparsers.add_parser(
        "stream", help="keep tables current from an inbox folder"
    )
    stream_subparsers = stream_parser.add_subparsers(metavar="STREAM", required=True)
    for name, job_type in STREAMS.items():
        job_parser = stream_subparsers.add_parser(name, **_get_help_kwargs(job_type))
        job_parser.add_argument("inbox", help="folder in which input files appear")
        job_parser.add_argument(
            "folder", help="folder for the job's tables and checkpoints"
        )
        if "store" in inspect.signature(job_type).parameters:
            job_parser.add_argument(
                "store", help="folder of the page store that the changes apply to"
            )
        job_parser.add_argument(
            "--every", help="keep running, with a batch every so often: '1 minute'"
        )
        job_parser.set_defaults(handler=_run_streaming_job, job_type=job_type)
    return parser


def _get_help_kwargs(obj: object) -> dict[str, str]:
    docstring = inspect.getdoc(obj).replace("``", "")
    return {"help": docstring.splitlines()[0], "description": docstring}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="folder of the input")
    parser.add_argument(
        "--save", help="write the returned rows as Parquet instead of showing some"
    )
    hints = typing.get_type_hints(job)
    for name, default in (job.__kwdefaults__ or {}).items():
        flag = f"--{name.replace('_', '-')}"
        hint = hints[name]
        if hint is bool:
            parser.add_argument(flag, action="store_true")
            continue
        parser.add_argument(
            flag,
            type=(typing.get_args(hint) or [hint])[0],
            nargs="+" if typing.get_origin(hint) is Sequence else None,
            default=default,
            help=None if default is None else "default: %(default)s",
        )
    parser.set_defaults(handler=_run_batch_job, job=job)


def _rank(spark: SparkSession, arguments: argparse.Namespace) -> None:
    dump = TextDump(spark, arguments.links, arguments.titles)
    option_names = ("iterations", "beta", "k", "quarantine", "strict")
    options = {name: getattr(arguments, name) for name in option_names}
    if arguments.variant == "both":
        publish_both_variants(dump, arguments.output, **options)
    else:
        publish_top_pages(dump, arguments.variant, arguments.output, **options)
    log.info("wrote %s", arguments.output)


def _run_batch_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = {
        name: getattr(arguments, name) for name in arguments.job.__kwdefaults__ or {}
    }
    if arguments.save:
        require_path_absent(spark, arguments.save)
    result = arguments.job(spark, arguments.data_dir, **options)
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=60)


def _run_streaming_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    store_args = [GraphStore(spark, arguments.store)] if "store" in arguments else []
    job = arguments.job_type(spark, arguments.inbox, arguments.folder, *store_args)
    if arguments.every:
        job.start(arguments.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up()
