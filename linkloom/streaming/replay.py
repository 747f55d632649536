"""Backfills: replay archived input through a streaming job and return its final result.

The archive is written to the job's input directory in chunks, in its original arrival order.
For each chunk, the job resumes from its checkpoints, processes the chunk and stops. It can then
be restarted on the same directory to continue with live input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from linkloom.operators.ordering import split_by_quantiles
from linkloom.runtime.files import require_path_absent
from linkloom.runtime.session import partitions_for, scoped_settings
from linkloom.runtime.workspace import new_shared_path
from linkloom.sources.dump import open_dump
from linkloom.sources.store import GraphStore
from linkloom.sources.text import write_lines
from linkloom.streaming.base import StreamJob
from linkloom.streaming.link_files import LinkFileIngestJob
from linkloom.streaming.live_graph import InlinkCountsJob, LiveTopPagesJob
from linkloom.streaming.monitors import (
    HourlyChangesJob,
    LinkBurstsJob,
    RevertedLinksJob,
)

DELIVERIES = 2

JobFactory = Callable[[SparkSession, str, str], StreamJob]


def stream_link_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Ingest link files as they arrive, appending edges and updating totals per target page."""
    lines_df = open_dump(spark, data_dir).placed_link_lines

    def write_chunk(chunk_df: DataFrame, inbox: str) -> None:
        write_lines(chunk_df, col("line_text"), inbox, ["line_pos"], append=True)

    chunks = split_by_quantiles(lines_df, col("line_pos"), deliveries)
    return _replay(LinkFileIngestJob, lines_df, chunks, write_chunk, output)


def stream_inlink_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Maintain each page's count of distinct linking pages from a stream of link changes."""
    store = GraphStore(spark, data_dir)
    return _replay_changes(
        partial(InlinkCountsJob, store=store), store, output, deliveries
    )


def stream_hourly_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Count additions, removals, edited pages and late changes per hour of the change feed."""
    return _replay_changes(
        HourlyChangesJob, GraphStore(spark, data_dir), output, deliveries
    )


def stream_link_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Alert on pages that suddenly gain links from more pages than linked to them before."""
    store = GraphStore(spark, data_dir)
    return _replay_changes(
        partial(LinkBurstsJob, store=store), store, output, deliveries
    )


def stream_reverted_links(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Detect links that are removed within an hour of being added, a sign of link spam."""
    return _replay_changes(
        RevertedLinksJob, GraphStore(spark, data_dir), output, deliveries
    )


def stream_top_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Refresh the published top ten pages from a stream of link changes."""
    store = GraphStore(spark, data_dir)
    return _replay_changes(
        partial(LiveTopPagesJob, store=store), store, output, deliveries
    )


def _replay_changes(
    job_factory: JobFactory, store: GraphStore, output: str | None, deliveries: int
) -> DataFrame:
    changes_df = store.table("link_changes")

    def write_chunk(chunk_df: DataFrame, inbox: str) -> None:
        chunk_df.write.mode("append").parquet(inbox)

    chunks = split_by_quantiles(changes_df, unix_micros("received_at"), deliveries)
    return _replay(job_factory, changes_df, chunks, write_chunk, output)


def _replay(
    job_factory: JobFactory,
    archive_df: DataFrame,
    chunks: list[DataFrame],
    write_chunk: Callable[[DataFrame, str], None],
    output: str | None,
) -> DataFrame:
    spark = archive_df.sparkSession
    output_dir = output or new_shared_path(spark, "stream")
    require_path_absent(spark, output_dir)
    job = job_factory(spark, f"{output_dir}/inbox", output_dir)
    # The number of state store partitions is fixed when a streaming query first starts.
    num_partitions = str(partitions_for(spark, archive_df.count()))
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
        for chunk_df in chunks:
            write_chunk(chunk_df, job.inbox)
            job.catch_up()
    return job.result()
