"""Infer page topics by label propagation from known tags."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from linkloom.functions.numeric import or_zero
from linkloom.functions.tiles import PropagationStep, ColumnArrays, plus
from linkloom.operators.frames import union_all
from linkloom.operators.links import (
    prefix_page_columns,
    linked_pages,
    symmetrize_links,
    degree_normalization_factors,
)
from linkloom.operators.matrix import LinkMatrix, link_matrix
from linkloom.operators.propagation import index_links, own, settle, with_self_loops
from linkloom.operators.skew import skew_join
from linkloom.runtime.workspace import materialize, release, create_local_table

# All tags within this many hops of a page contribute to its topic scores.
PROPAGATION_STEPS = 2
# Factor applied to the evidence at each hop.
DECAY = 0.8
TOPICS_PER_BATCH = 16
_VOTES_SCHEMA = "page_id BIGINT, topic_id BIGINT, evidence DOUBLE, total DOUBLE"


def infer_topics(links: DataFrame, tags: DataFrame) -> DataFrame:
    """Return the most likely ``topic_id`` of each page connected to a tag, ignoring link direction.

    Within ``PROPAGATION_STEPS`` hops of a tag, ``confidence`` is the topic's share of the page's
    total evidence. Links are normalized by degree so that hub pages do not dominate. More distant
    pages inherit the topic of their most confident neighbor among those closest to a tag, with
    decayed confidence.
    """
    neighbors = materialize(symmetrize_links(links))
    return _propagate_to_unlabeled(neighbors, _compute_topic_votes(neighbors, tags))


def _compute_topic_votes(neighbors: DataFrame, tags: DataFrame) -> DataFrame:
    """Propagate topics in batches, one column per topic, and return each page's top topic."""
    topics = tags.select("topic_id").distinct().orderBy("topic_id")
    topic_ids = (row.topic_id for row in topics.toLocalIterator())
    pages = union_all([tags.select("page_id"), degree_normalization_factors(neighbors)])
    with link_matrix(neighbors, pages) as matrix:
        batch_votes = [
            materialize(_propagate_topic_batch(matrix, tags, batch))
            for batch in batched(topic_ids, TOPICS_PER_BATCH)
        ]
    votes = union_all(
        [create_local_table(tags.sparkSession, [], _VOTES_SCHEMA), *batch_votes]
    ).groupBy("page_id")
    top_topic = F.min(struct(-col("evidence").cast("float"), "topic_id"))["topic_id"]
    confidence = F.max("evidence") / F.sum("total")
    labeled = materialize(
        votes.agg(top_topic.alias("topic_id"), confidence.alias("confidence"))
    )
    release(*batch_votes)
    return labeled


def _propagate_topic_batch(
    matrix: LinkMatrix, tags: DataFrame, topic_ids: Sequence[int]
) -> DataFrame:
    """Return each page's top topic among ``topic_ids``, its ``evidence`` and the batch ``total``."""
    topics = {
        f"topic_{n}": lit(topic).cast("bigint") for n, topic in enumerate(topic_ids)
    }
    topic_cols = list(topics)
    indicator_cols = [
        when(col("topic_id").eqNullSafe(topic), 1.0).alias(f"known_{name}")
        for name, topic in topics.items()
    ]
    seeds = tags.select("page_id", *indicator_cols).dropna(thresh=2)

    def scale_evidence(state: ColumnArrays) -> ColumnArrays:
        return {
            name: state.get(name, state[f"known_{name}"]) * state["scale"]
            for name in topic_cols
        }

    def update_evidence(state: ColumnArrays, received: ColumnArrays) -> ColumnArrays:
        weight = state["scale"] * DECAY
        return state | {
            name: plus(state[f"known_{name}"], received[name] * weight)
            for name in topic_cols
        }

    step = PropagationStep(
        dict.fromkeys(topic_cols),
        update_evidence,
        kept=seeds.columns[1:],
        prepare=scale_evidence,
    )
    sort_keys = [
        when(
            col(name).isNotNull(),
            struct((-col(name).cast("float")).alias("order"), topic.alias("topic_id")),
        )
        for name, topic in topics.items()
    ]
    return matrix.step([step] * PROPAGATION_STEPS, topic_cols)(seeds).select(
        "page_id",
        array_min(array(*sort_keys))["topic_id"].alias("topic_id"),
        array_max(array(*topic_cols)).alias("evidence"),
        sum(map(or_zero, topic_cols)).alias("total"),
    )


def _propagate_to_unlabeled(neighbors: DataFrame, labeled: DataFrame) -> DataFrame:
    """Propagate topics along only the links into unlabeled pages, until no new page is reached."""
    links_to_unlabeled = skew_join(
        neighbors, prefix_page_columns(labeled.select("page_id"), "dst"), "dst", "anti"
    )
    links_to_unlabeled = materialize(links_to_unlabeled.select("src", "dst"))
    initial_state = materialize(
        linked_pages(links_to_unlabeled).join(labeled, "page_id", "left")
    )
    best_neighbor = F.max(
        struct(col("confidence").cast("float").alias("confidence"), "topic_id")
    )
    with index_links(
        with_self_loops(links_to_unlabeled, initial_state.select("page_id"))
    ) as index:
        step = index.step(
            coalesce(own("topic_id"), best_neighbor["topic_id"]).alias("topic_id"),
            coalesce(own("confidence"), best_neighbor["confidence"] * DECAY).alias(
                "confidence"
            ),
            (own("topic_id").isNull() & best_neighbor["topic_id"].isNotNull()).alias(
                "fresh"
            ),
        )
        state = settle(initial_state, step, col("fresh"))
    return union_all(
        [labeled, state.drop("fresh").dropna().join(labeled, "page_id", "anti")]
    )
