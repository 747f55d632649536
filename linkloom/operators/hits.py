"""HITS hub and authority scores."""

from __future__ import annotations

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from linkloom.defaults import ITERATIONS
from linkloom.functions.tiles import PropagationStep
from linkloom.operators.links import to_simple_graph
from linkloom.operators.matrix import link_matrix
from linkloom.operators.propagation import STEPS_PER_CHECKPOINT
from linkloom.runtime.workspace import (
    checkpoint,
    materialize,
    store_with_metrics,
    release,
)


def compute_hits_scores(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Compute ``hub`` and ``authority`` for every linked page, each normalized to a maximum of 1.

    An iteration sums hub scores into the targets' authorities, then authorities into the
    sources' hub scores. Duplicate links and self-links are ignored. Normalization commutes with
    the sums, so it is only applied at checkpoints, which is often enough to prevent overflow.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    distinct_links = materialize(to_simple_graph(links))
    by_target = distinct_links.groupBy(col("dst").alias("page_id"))
    checkpointed, authorities = _normalize_by_max(
        by_target.agg(count("*").cast("double").alias("score"))
    )
    authority_step = PropagationStep({"score": None}, lambda _, received: received)
    hub_step = authority_step._replace(backward=True)
    with link_matrix(distinct_links, authorities.select("page_id")) as matrix:
        # If a batch ends mid-iteration, `authorities` temporarily holds hub scores.
        for steps in batched(
            [hub_step, authority_step] * (iterations - 1), STEPS_PER_CHECKPOINT
        ):
            previous = checkpointed
            checkpointed, authorities = _normalize_by_max(
                matrix.step(steps, ["score"])(authorities)
            )
            release(previous)
        _, hubs = _normalize_by_max(matrix.step([hub_step], ["score"])(authorities))
    release(distinct_links)
    scores = hubs.toDF("page_id", "hub").join(
        authorities.toDF("page_id", "authority"), "page_id", "full"
    )
    return scores.fillna(0.0, ["hub", "authority"])


def _normalize_by_max(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed scores and the same scores divided by their maximum."""
    checkpointed, metrics = store_with_metrics(
        checkpoint, scores, largest=F.max("score")
    )
    return checkpointed, checkpointed.withColumn(
        "score", col("score") / (metrics["largest"] or 1.0)
    )
