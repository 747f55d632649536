"""K-core decomposition: find the largest ``k`` for which each page belongs to the k-core.

Each page's estimate starts at its neighbor count and is repeatedly lowered to the h-index of its
neighbors' estimates: the largest ``h`` such that ``h`` neighbors have an estimate of at least
``h``. The estimates converge to the exact core numbers for all shells at once (Montresor,
De Pellegrini and Miorandi, "Distributed k-Core Decomposition", 2013).
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, least

from linkloom.functions.tiles import PropagationStep, ColumnArrays
from linkloom.operators.chains import SHORT_CHAIN_LENGTH
from linkloom.operators.components import connected_components
from linkloom.operators.links import join_ends, symmetrize_links, reverse
from linkloom.operators.matrix import LinkMatrix, link_matrix
from linkloom.operators.propagation import (
    STEPS_PER_CHECKPOINT,
    LinkIndex,
    index_links,
    run_steps,
)
from linkloom.operators.skew import N_SALTS_COLUMN, KeyDistribution, skew_join
from linkloom.runtime.workspace import (
    materialize,
    release,
    scratch_scope,
    create_local_table,
)


def core_numbers(links: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``n_neighbors`` and ``coreness`` to ``pages``, ignoring direction, duplicates and self-links."""
    neighbors = materialize(symmetrize_links(links))
    by_page = neighbors.groupBy(col("src").alias("page_id"))
    degrees = materialize(by_page.agg(F.count("*").alias("n_neighbors")))
    distribution = KeyDistribution.from_counts(
        degrees.withColumnRenamed("page_id", "src"), "n_neighbors", "src"
    )
    annotated_links = distribution.with_slice_count(neighbors)
    is_hub = col(N_SALTS_COLUMN) > 1
    page_ids = degrees.select("page_id")
    with (
        index_links(
            reverse(annotated_links.filter(is_hub).select("src", "dst"))
        ) as hub_index,
        link_matrix(
            annotated_links.filter(~is_hub), page_ids, at_sources=True
        ) as matrix,
    ):
        update_non_hubs = matrix.step(
            [_build_coreness_update_step()] * STEPS_PER_CHECKPOINT, ["core"]
        )

        def update_coreness(state: DataFrame) -> DataFrame:
            return update_non_hubs(
                state
                if distribution.hot is None
                else _update_hub_coreness(hub_index, state)
            )

        state = degrees.select(
            "page_id", col("n_neighbors").cast("double").alias("core")
        )
        prev_total = None
        for n_steps in count(STEPS_PER_CHECKPOINT, STEPS_PER_CHECKPOINT):
            state, metrics = run_steps(state, update_coreness, 1, total=F.sum("core"))
            if metrics["total"] == prev_total:
                break
            prev_total = metrics["total"]
            if n_steps % SHORT_CHAIN_LENGTH == 0:
                state = _cascade_coreness_updates(neighbors, matrix, state)
    cores = degrees.join(state, "page_id").select(
        *degrees.columns, col("core").cast("int").alias("coreness")
    )
    return pages.join(cores, "page_id", "left").fillna(0, ["n_neighbors", "coreness"])


def _build_coreness_update_step() -> PropagationStep:
    """Build the per-block h-index update. Hubs receive no messages here and keep their estimates."""

    def compute_h_index(
        slots: np.ndarray, values: np.ndarray, state: ColumnArrays
    ) -> np.ndarray:
        sorted_keys = np.sort(slots << 32 | values.astype(np.int64))
        slots = sorted_keys >> 32
        values = sorted_keys & (2**32 - 1)
        n_messages = np.bincount(slots, minlength=len(state["core"]))
        desc_position = np.cumsum(n_messages)[slots] - np.arange(len(slots))
        h_index = np.bincount(slots[values >= desc_position], minlength=len(n_messages))
        return np.where(
            n_messages > 0, np.minimum(h_index, state["core"]), state["core"]
        )

    return PropagationStep(
        {"core": None},
        lambda _, messages: messages,
        ["core"],
        backward=True,
        combine=compute_h_index,
    )


def _update_hub_coreness(hub_index: LinkIndex, state: DataFrame) -> DataFrame:
    """Update the estimates of hubs, which have too many neighbors for one task.

    There are at most two hubs per partition. Equal values are pre-aggregated before the shuffle,
    so each hub receives one row per distinct value.
    """
    value_counts = hub_index.follow(state).groupBy("dst", "core").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy("dst").orderBy(desc("core"))
    )
    h_indices = (
        value_counts.withColumn("backed", least("core", cumulative_count))
        .groupBy("dst")
        .max("backed")
    )
    hub_estimates = create_local_table(
        state.sparkSession, h_indices.collect(), "page_id BIGINT, backed DOUBLE"
    )
    joined = state.join(broadcast(hub_estimates), "page_id", "left")
    return joined.select("page_id", least("core", "backed").alias("core"))


def _build_slack_count_step() -> PropagationStep:
    """Build a step that computes each page's slack (``spare``), which is null for hubs.

    Slack is the number of neighbors at or above the page's estimate, minus that estimate.
    """

    def compute_slack(
        slots: np.ndarray, values: np.ndarray, state: ColumnArrays
    ) -> np.ndarray:
        core = state["core"]
        n_supporting = np.bincount(slots[values >= core[slots]], minlength=len(core))
        return np.where(
            np.bincount(slots, minlength=len(core)) > 0, n_supporting - core, np.nan
        )

    def update(state: ColumnArrays, messages: ColumnArrays) -> ColumnArrays:
        return {"core": state["core"], "spare": messages["core"]}

    return PropagationStep(
        {"core": None}, update, ["core"], backward=True, combine=compute_slack
    )


def _cascade_coreness_updates(
    neighbors: DataFrame, matrix: LinkMatrix, state: DataFrame
) -> DataFrame:
    """Apply cascading decrements along chains of any length, and release the input ``state``.

    A page with no slack must be decremented as soon as any neighbor with the same estimate is. A
    connected component of such pages is therefore decremented as a whole if any member has negative
    slack. Coreness levels where no page has negative slack are skipped.
    """
    with scratch_scope(state.sparkSession) as keep:
        cores = state.select("page_id", "core")
        slack = matrix.step([_build_slack_count_step()], ["core", "spare"])(cores)
        no_slack = materialize(slack.filter(col("spare") <= 0))
        unstable_levels = materialize(
            no_slack.filter(col("spare") < 0).select("core").distinct()
        )
        candidates = materialize(skew_join(no_slack, unstable_levels, "core", "semi"))
        same_level_links = join_ends(neighbors, candidates).filter(
            col("src_core") == col("dst_core")
        )
        components = connected_components(
            materialize(same_level_links.select("src", "dst")),
            candidates.select("page_id"),
        )
        members = materialize(components.join(candidates, "page_id"))
        unstable_ids = (
            members.filter(col("spare") < 0).select("component_id").distinct()
        )
        decremented = skew_join(members, unstable_ids, "component_id", "semi").select(
            "page_id", col("core") - 1
        )
        min_cores = (
            cores.union(decremented).groupBy("page_id").agg(F.min("core").alias("core"))
        )
        new_state = keep(materialize(min_cores))
    release(state)
    return new_state
