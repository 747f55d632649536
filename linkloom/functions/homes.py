"""Graph partitioning: assign each page a ``home`` partition so that few links cross partitions.

Partitions are chosen by label propagation. This affects only data placement, never page values.
Each hash-partitioned block is a uniform sample of all pages, so balancing the partitions within
every block also balances them globally.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from linkloom.functions.tiles import (
    N_TILE_KINDS,
    DANGLING_TILE_KIND,
    LinkArrays,
    PropagationStep,
    ColumnArrays,
    serialize_by_target_block,
    fill_nulls_with_zero,
)

# Pickle by value, since this package may not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A page and its columns use roughly as much task memory as this many links.
LINKS_PER_PAGE = 4
MAX_VOTES_PER_DIRECTION = 6
# Voting fills a partition up to this multiple of the mean load. Overflow is reassigned at random.
MAX_PARTITION_LOAD_FACTOR = 1.25
# Exponents that down-weight a vote by the voter's degree and by its partition's page count.
DEGREE_EXPONENT = 0.25
PARTITION_LOAD_EXPONENT = 0.75


def build_partition_vote_steps(n_partitions: int) -> list[PropagationStep]:
    """Build the label propagation steps that assign each page a ``home`` below ``n_partitions``.

    Requires the ``in_links`` and ``out_links`` columns. Steps alternate between votes from
    out-neighbors and in-neighbors; ``support`` carries over the previous direction's vote weight
    for the chosen partition. High-degree voters are down-weighted as they are less informative.
    """

    def draw_uniform(own: ColumnArrays, size: int) -> np.ndarray:
        return np.random.default_rng(abs(int(own["page_id"][0]))).random(size)

    def assign_random_partitions(own: ColumnArrays) -> np.ndarray:
        return np.floor(n_partitions * draw_uniform(own, len(own["page_id"])))

    def prepare_votes(own: ColumnArrays) -> ColumnArrays:
        partition = np.where(
            np.isnan(own["home"]), assign_random_partitions(own), own["home"]
        )
        log_degree = np.rint(np.log2(1 + own["in_links"] + own["out_links"]))
        can_vote = (own["in_links"] > 0) & (own["out_links"] > 0)
        return {
            "home": partition,
            "ballot": np.where(can_vote, log_degree * n_partitions + partition, np.nan),
        }

    def tally_votes(
        slots: np.ndarray, votes: np.ndarray, own: ColumnArrays
    ) -> np.ndarray:
        has_vote = ~np.isnan(votes)
        partition = own["home"].astype(np.int64)
        log_degrees, voted_partitions = np.divmod(
            votes[has_vote].astype(np.int64), n_partitions
        )
        page_offsets = np.arange(len(partition)) * n_partitions
        pair_keys = np.concatenate(
            [page_offsets + partition, page_offsets[slots[has_vote]] + voted_partitions]
        )
        candidates, candidate_indices = np.unique(pair_keys, return_inverse=True)
        # Round the weights up to integers, which compress well.
        weights = np.ceil(12 * 0.5 ** (log_degrees * DEGREE_EXPONENT))
        support = np.bincount(
            candidate_indices[len(partition) :], weights, len(candidates)
        )
        score = support + 0.01 * draw_uniform(own, len(candidates))
        score[candidate_indices[: len(partition)]] += fill_nulls_with_zero(
            own["support"]
        )
        score /= (1.0 + np.bincount(partition, minlength=n_partitions))[
            candidates % n_partitions
        ] ** PARTITION_LOAD_EXPONENT
        max_scores = np.maximum.reduceat(
            score, np.searchsorted(candidates, page_offsets)
        )
        best = np.flatnonzero(score == max_scores[candidates // n_partitions])
        best = best[np.searchsorted(candidates[best], page_offsets)]
        return np.stack([candidates[best] % n_partitions, support[best]]).astype(float)

    def apply_votes(_: ColumnArrays, received: ColumnArrays) -> ColumnArrays:
        return dict(zip(("home", "support"), received["ballot"]))

    def rebalance_partitions(own: ColumnArrays, received: ColumnArrays) -> ColumnArrays:
        partition = apply_votes(own, received)["home"]
        load = LINKS_PER_PAGE + own["out_links"]
        order = np.lexsort((load, partition))
        cumulative_load = np.cumsum(load[order])
        partition_offsets = (cumulative_load - load[order])[
            np.searchsorted(partition[order], partition[order])
        ]
        overflow = order[
            cumulative_load - partition_offsets
            > MAX_PARTITION_LOAD_FACTOR * cumulative_load[-1] / n_partitions
        ]
        partition[overflow] = assign_random_partitions(own)[overflow]
        return {"home": partition, "out_links": own["out_links"].astype(float)}

    forward_step = PropagationStep(
        {"ballot": None},
        apply_votes,
        ["home", "support"],
        prepare_votes,
        combine=tally_votes,
        lowest=True,
    )
    steps = [
        forward_step._replace(backward=True),
        forward_step,
    ] * MAX_VOTES_PER_DIRECTION
    return [*steps[:-1], forward_step._replace(update=rebalance_partitions)]


def move_home(
    own: ColumnArrays, links: LinkArrays, blocks: Sequence[int], kept: Sequence[str]
) -> pa.Table:
    """Serialize a block's pages, their ``kept`` constant columns and its links for repartitioning.

    Every page must have ``id``, ``is_dead_end`` and ``home``, which is an index into ``blocks``.
    """
    page_blocks, src_blocks, dst_blocks = (
        np.take(blocks, pages["home"]) for pages in (own, links.src, links.dst)
    )
    tile_kinds = np.where(
        links.hot, 1, np.where(links.dst["is_dead_end"], DANGLING_TILE_KIND, 0)
    )
    link_columns = {
        "block": np.where(links.hot, dst_blocks, src_blocks),
        "tile": N_TILE_KINDS * np.where(links.hot, src_blocks, dst_blocks) + tile_kinds,
        "near": np.where(links.hot, links.dst["id"], links.src["id"]),
        "far": np.where(links.hot, links.src["id"], links.dst["id"]),
    }
    pages = {name: own[name] for name in ("page_id", *kept)}
    return serialize_by_target_block(
        {"block": page_blocks, **pages}, link_columns | links.weights
    )
