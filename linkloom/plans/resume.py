"""Resumable ranking runs that skip completed iterations on restart."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, xxhash64

from linkloom.defaults import ITERATIONS
from linkloom.operators.frames import union_all
from linkloom.operators.propagation import STEPS_PER_CHECKPOINT, advance, index_links
from linkloom.operators.ranking import Ranking, validate_iterations
from linkloom.runtime.workspace import new_shared_path
from linkloom.sources.commits import CommitLog
from linkloom.sources.dump import open_dump

log = logging.getLogger(__name__)


def run_with_snapshots(
    ranking: Ranking,
    folder: str,
    iterations: int = ITERATIONS,
    stop_after: int | None = None,
) -> DataFrame:
    """Run ``ranking`` with periodic rank snapshots in ``folder`` and return the latest snapshot.

    The run resumes from the latest committed snapshot with the same links, initial ranks and
    parameters; a completed run is read without recomputation. ``stop_after`` stops the run early
    at that iteration. The ``iteration`` column holds the iteration of the returned ranks.
    """
    validate_iterations(iterations)
    spark = ranking.links.sparkSession
    commit_log = CommitLog(spark, f"{folder}/{_fingerprint(ranking, iterations)}")
    target_steps = iterations if stop_after is None else min(stop_after, iterations)

    def load_latest_snapshot() -> tuple[int, DataFrame]:
        snapshot = commit_log.latest()
        if snapshot is None:
            return 0, ranking.start
        return snapshot.number, spark.read.schema(ranking.start.schema).parquet(
            snapshot.path
        )

    completed_steps, ranks = load_latest_snapshot()
    log.info(
        "%d of %d steps are already saved in %s",
        completed_steps,
        iterations,
        commit_log.root,
    )
    if completed_steps < target_steps:
        with index_links(ranking.links) as index:
            step = ranking.step(index)
            while completed_steps < target_steps:
                n_steps = min(STEPS_PER_CHECKPOINT, target_steps - completed_steps)
                commit_log.commit(
                    completed_steps + n_steps,
                    advance(ranks, step, n_steps).write.parquet,
                )
                completed_steps, ranks = load_latest_snapshot()
    return ranks.select(lit(completed_steps).alias("iteration"), "*")


def _fingerprint(ranking: Ranking, iterations: int) -> str:
    """Hash all inputs that determine the ranks, independently of row order."""

    def count_and_checksum(df: DataFrame) -> tuple:
        row_hash = xxhash64(*df.columns).cast("decimal(38, 0)")
        return tuple(df.agg(count("*"), F.sum(row_hash)).first())

    inputs = (
        count_and_checksum(ranking.links),
        count_and_checksum(ranking.start),
        ranking.rules,
        iterations,
    )
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:32]


def ranks_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    stop_after: int = 10,
) -> DataFrame:
    """Stop a taxed PageRank run early, resume it in a second run, and return both results.

    The second run depends only on the dump and the snapshots the first run wrote to ``output``.
    """
    snapshot_dir = output or new_shared_path(spark, "saves")
    return union_all(
        run_with_snapshots(
            open_dump(spark, data_dir).taxed_ranking(), snapshot_dir, stop_after=stop
        )
        for stop in (stop_after, None)
    )
