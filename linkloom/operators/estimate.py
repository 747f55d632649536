"""Approximate top-k ranking with a guaranteed error bound and reduced shuffle volume."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    format_string,
    greatest,
    least,
    lit,
    when,
)

from linkloom.defaults import ITERATIONS
from linkloom.functions.numeric import or_zero
from linkloom.operators.frames import union_all
from linkloom.operators.ordering import top_k_rows
from linkloom.operators.propagation import (
    LinkIndex,
    Step,
    index_links,
    own,
    run_steps,
    with_self_loops,
)
from linkloom.operators.ranking import Ranking, RankRule, validate_iterations
from linkloom.runtime.workspace import materialize

log = logging.getLogger(__name__)

TOLERANCE = 0.11


def estimate_top_pages(
    ranking: Ranking, k: int, iterations: int = ITERATIONS, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the ``k`` pages with the highest ``rank_estimate`` after ``iterations`` steps.

    All iterations run, but a page sends an update only if its rank differs enough from the last
    value it sent, or if it has become ranked or unranked. Each iteration introduces a small
    multiplicative error, and the total is bounded by a factor of ``1 + tolerance`` in either
    direction, on any graph. The set of pages that end up ranked is exact.
    """
    validate_iterations(iterations)
    if tolerance < 0:
        raise ValueError(f"tolerance must not be negative, not {tolerance}")
    (rule,) = ranking.rules
    targets = ranking.links.select(col("dst").alias("page_id"))
    pages = union_all([ranking.start, targets]).groupBy("page_id")
    pages = materialize(pages.agg(F.max(rule.column).alias("rank")))
    zero = lit(0).cast("bigint")
    initial_state = pages.withColumns(
        {
            "told": lit(None).cast("double"),
            "received": lit(0.0),
            "n_in": zero,
            "n_heard": zero,
        }
    )
    with index_links(with_self_loops(ranking.links, pages.select("page_id"))) as index:
        step = _build_delta_step(
            index, rule, (1 + tolerance) ** (1 / max(iterations, 1))
        )
        state, metrics = run_steps(
            initial_state, step, iterations, n_heard=or_zero(F.sum("n_heard"))
        )
    log.info("estimated the leaders by following links %d times", metrics["n_heard"])

    # Round to six significant digits so that floating-point noise cannot reorder the top pages.
    rounded = format_string("%.5e", "rank").cast("double").alias("rank_estimate")
    estimates = state.filter(col("rank").isNotNull()).select("page_id", rounded)
    return top_k_rows(estimates, [desc("rank_estimate"), asc("page_id")], k)


def _build_delta_step(index: LinkIndex, rule: RankRule, factor: float) -> Step:
    """Build a step in which a page sends a delta only if its rank has drifted by more than ``factor``.

    Each page tracks the last rank it sent (``told``), the running sum of incoming contributions
    (``received``) and its number of links from ranked pages (``n_in``).
    """
    rank = col("rank")
    last_sent = col("told")
    is_self_loop = col("stay")
    n_in_delta = rank.isNotNull().cast("int") - last_sent.isNotNull().cast("int")
    should_send = (n_in_delta != 0) | (
        greatest(rank, last_sent) > factor * least(rank, last_sent)
    )
    contribution_delta = (or_zero(rank) - or_zero(last_sent)) * col(rule.share)
    received = F.sum(when(is_self_loop, col("received")).otherwise(contribution_delta))
    n_in = F.sum(when(is_self_loop, col("n_in")).otherwise(n_in_delta))
    return index.step(
        when(n_in > 0, rule.after_tax(received)).alias("rank"),
        F.max(when(is_self_loop, when(should_send, rank).otherwise(last_sent))).alias(
            "told"
        ),
        received.alias("received"),
        n_in.alias("n_in"),
        (own("n_heard") + count_if(~is_self_loop)).alias("n_heard"),
        where=is_self_loop | should_send,
    )
