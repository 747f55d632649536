"""Iterative message passing over links.

The links are shuffled, sorted and cached once. Each step joins them with one row per page and
aggregates by target. The result is already partitioned for the next join, so a step costs one
shuffle of partially aggregated values and the links are never reshuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from linkloom.operators.frames import union_all
from linkloom.operators.skew import KeyDistribution
from linkloom.runtime.session import (
    SHUFFLE_CLEANUP_SETTINGS,
    partitions_for,
    scoped_settings,
)
from linkloom.runtime.workspace import (
    non_owning_view,
    checkpoint,
    materialize,
    store_with_metrics,
    release,
)

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_CHECKPOINT = 5
# Approximate amount of state that a task holds in memory when rows are wide.
WIDE_PARTITION_BYTES = 96 << 20

# Adaptive execution would coalesce the partitions that the steps rely on and lose the partitioning
# at every checkpoint. Size estimates inside a loop are too unreliable for automatic broadcasts.
# The remaining settings let all steps share one generated class and reduce planning time.
_LOOP_SETTINGS = {
    **SHUFFLE_CLEANUP_SETTINGS,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


@dataclass(frozen=True)
class LinkIndex:
    """Cached links, partitioned by source, with hot sources salted across several partitions.

    ``layers`` names the columns that identify independent graphs processed in the same steps.
    """

    links: DataFrame
    load: KeyDistribution
    layers: tuple[str, ...]

    def follow(self, pages: DataFrame) -> DataFrame:
        """Join ``pages`` with their out-links, returning one row per link with both sides' columns."""
        return self.links.join(self.load.replicate(pages), self.load.join_keys)

    def step(self, *received: Column, where: Column | None = None) -> Step:
        """Build a step that aggregates ``received`` by target over the links matching ``where``."""
        group_keys = [*self.layers, col("dst").alias("page_id")]

        def propagate(pages: DataFrame) -> DataFrame:
            messages = self.follow(pages)
            if where is not None:
                messages = messages.filter(where)
            return messages.groupBy(*group_keys).agg(*received)

        return propagate


class TargetSortedLinkIndex(LinkIndex):
    """A link index that is sorted by target and looks up sources with a shuffled hash join.

    Rows for the same target are contiguous, so they are aggregated in a streaming pass. This
    avoids sorting or spilling a wide value once per link.
    """

    def follow(self, pages: DataFrame) -> DataFrame:
        return self.links.join(
            self.load.replicate(pages).hint("shuffle_hash"), self.load.join_keys
        )


@contextmanager
def index_links(links: DataFrame, layers: Sequence[str] = ()) -> Iterator[LinkIndex]:
    """Index ``links`` for a ``with`` block. Materialize any result needed after the block exits."""
    by_source = links.withColumnRenamed("src", "page_id")
    # The key order must match a step's grouping order to avoid a second shuffle.
    distribution = KeyDistribution.of(by_source, *layers, "page_id")
    with pinned(
        distribution.scatter(by_source), distribution.join_keys, distribution.partitions
    ) as cached:
        yield LinkIndex(cached, distribution, tuple(layers))


@contextmanager
def index_for_wide_pages(
    links: DataFrame, n_pages: int, page_bytes: int
) -> Iterator[LinkIndex]:
    """Like :func:`index_links`, for a state of ``n_pages`` rows of up to ``page_bytes`` each."""
    spark = links.sparkSession
    by_source = links.withColumnRenamed("src", "page_id")
    distribution = KeyDistribution.of(by_source, "page_id")
    pages_per_task = max(WIDE_PARTITION_BYTES // page_bytes, 1)
    partitions = max(
        distribution.partitions, partitions_for(spark, n_pages, pages_per_task)
    )
    agg_settings = {
        "spark.sql.execution.replaceHashWithSortAgg": "true",
        "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(
            2 * pages_per_task
        ),
    }
    with (
        scoped_settings(spark, agg_settings),
        pinned(
            distribution.scatter(by_source),
            distribution.join_keys,
            partitions,
            ["dst", "page_id"],
        ) as cached,
    ):
        yield TargetSortedLinkIndex(cached, distribution, ())


def loop_settings(spark: SparkSession, partitions: int) -> AbstractContextManager[None]:
    """Fix the shuffle partition count and clean up shuffle files eagerly within a ``with`` block."""
    settings = {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    return scoped_settings(spark, settings)


@contextmanager
def pinned(
    table: DataFrame, keys: Sequence[str], partitions: int, order: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Partition and cache ``table`` so joins on ``keys`` do not shuffle it within a ``with`` block.

    Each partition is sorted by ``order`` if given, otherwise by ``keys``.
    """
    with loop_settings(table.sparkSession, partitions):
        if _reads_checkpoint(table):
            table = materialize(table)
        cached = (
            table.repartition(partitions, *keys)
            .sortWithinPartitions(*order or keys)
            .persist()
        )
        try:
            yield cached
        finally:
            cached.unpersist()


def _reads_checkpoint(table: DataFrame) -> bool:
    """Check if ``table`` reads a checkpoint, in which case only its first use per plan hits the cache."""
    return "LogicalRDD" in table._jdf.logicalPlan().toString()


def with_self_loops(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Add a self-loop for each of ``pages``, flagged by the boolean column ``stay``.

    The self-loop carries a page's state into the next step. Each step then references the
    previous one only once, so query plans grow linearly instead of doubling with every step.
    """
    self_loops = pages.withColumns({"src": col("page_id"), "dst": col("page_id")}).drop(
        "page_id"
    )
    return union_all(
        [links.withColumn("stay", lit(False)), self_loops.withColumn("stay", lit(True))]
    )


def own(column: str) -> Column:
    """Return an aggregate that selects a page's previous value of ``column`` from its self-loop."""
    return F.max(when(col("stay"), col(column)))


def advance(state: DataFrame, step: Step, n_steps: int) -> DataFrame:
    """Apply ``step`` ``n_steps`` times with periodic checkpoints. The last few steps remain lazy.

    Each intermediate checkpoint is deleted once the next one is written.
    """
    checkpoints = []
    for step_index in range(n_steps):
        if step_index and step_index % STEPS_PER_CHECKPOINT == 0:
            state = checkpoint(state)
            release(*checkpoints)
            checkpoints = [state]
        state = step(state)
    return state


def run_steps(
    state: DataFrame, step: Step, n_steps: int, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run ``n_steps`` steps and return the checkpointed final state with its ``metrics``.

    Each stored state is deleted as soon as the next is written, so at most two exist at a time.
    The input state is deleted too, unless it is wrapped in :func:`non_owning_view`.
    """
    while True:
        batch_steps = min(n_steps, STEPS_PER_CHECKPOINT)
        n_steps -= batch_steps
        batch_metrics = {} if n_steps else metrics
        next_state, stats = store_with_metrics(
            checkpoint, advance(state, step, batch_steps), **batch_metrics
        )
        release(state)
        if not n_steps:
            return next_state, stats
        state = next_state


def settle(state: DataFrame, step: Step, is_active: Column) -> DataFrame:
    """Iterate until no page matches ``is_active`` and return the checkpointed final state."""
    state = non_owning_view(state)
    while True:
        state, stats = run_steps(
            state, step, STEPS_PER_CHECKPOINT, n_active=count_if(is_active)
        )
        if not stats["n_active"]:
            return state
