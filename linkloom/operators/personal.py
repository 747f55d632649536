"""Personalized PageRank for many readers at once, estimated with Monte Carlo random walks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
)

from linkloom.defaults import BETA
from linkloom.functions.numeric import hashed_uniform
from linkloom.operators.frames import union_all
from linkloom.operators.ordering import with_global_row_number
from linkloom.operators.propagation import Step, pinned
from linkloom.operators.skew import (
    KeyDistribution,
    get_hot_key_min_rows,
    skew_join,
    with_group_aggregates,
)
from linkloom.runtime.session import partitions_for
from linkloom.runtime.workspace import (
    checkpoint,
    store_with_count,
    materialize,
    release,
)

MIN_SCORE = 0.01
SURFERS = 500

_PAIR = ("reader_id", "page_id")


def estimate_personalized_pagerank(
    links: DataFrame,
    saved_pages: DataFrame,
    min_score: float = MIN_SCORE,
    surfers_per_reader: int = SURFERS,
    beta: float = BETA,
) -> DataFrame:
    """Return each reader's unsaved pages with an estimated visit share of at least ``min_score``.

    ``saved_pages`` holds distinct ``reader_id``, ``page_id`` pairs. A reader's random surfers
    start uniformly on those pages and follow links until they teleport or reach a dead end. The
    surfers on a page are split evenly over its out-links, which are sampled only when there are
    fewer surfers than links. Each reader therefore needs at most ``surfers_per_reader`` rows per
    step, regardless of graph size or out-degree. The walk stops once the remaining surfers could
    add no more than half of ``min_score``.
    """
    if not (0 < beta < 1 and 0 < min_score <= 1):
        raise ValueError("beta and min_score must lie between 0 and 1")
    seeds = materialize(saved_pages.select(*_PAIR))
    seeds_with_counts = with_group_aggregates(
        seeds, "reader_id", n_saved=count("page_id")
    )
    crowds = seeds_with_counts.select(
        *_PAIR, (surfers_per_reader / col("n_saved")).alias("surfers")
    )
    n_steps = math.ceil(math.log(min_score / 2, beta))
    # The initial visits are all to saved pages, so they only count toward the denominator.
    total_visits = surfers_per_reader + F.sum("visits").over(
        Window.partitionBy("reader_id")
    )
    with _simulate_random_walks(links, checkpoint(crowds), beta, n_steps) as visits:
        scores = visits.select(*_PAIR, (col("visits") / total_visits).alias("score"))
        high_scores = materialize(scores.filter(col("score") >= min_score))
    return high_scores.join(seeds, [*_PAIR], "anti")


@contextmanager
def _simulate_random_walks(
    links: DataFrame, crowds: DataFrame, beta: float, n_steps: int
) -> Iterator[DataFrame]:
    """Yield the ``visits`` per reader and page over a random walk of ``n_steps`` steps.

    ``crowds`` holds the initial number of surfers per reader and page. The output of every step
    is partitioned by reader, so the final aggregation needs no extra shuffle.

    Links are numbered in source order, so a page's out-links are the ``degree`` consecutive IDs
    starting at ``first``. Each step samples link IDs and joins with only those links.
    """
    spark = links.sparkSession
    # A unique ID lets the sort spread any number of duplicate links across range partitions.
    links_with_ids = links.select(
        "src", "dst", monotonically_increasing_id().alias("copy")
    )
    numbered_links = with_global_row_number(
        links_with_ids, links_with_ids.columns, "link"
    )
    by_source = numbered_links.groupBy(col("src").alias("page_id"))
    link_ranges = materialize(
        by_source.agg(F.min("link").alias("first"), count("*").alias("degree"))
    )
    targets = numbered_links.select("link", col("dst").alias("page_id"))
    state = checkpoint(
        skew_join(crowds, link_ranges, "page_id", "left").withColumn("step", lit(0))
    )
    states = [state]

    n_readers, n_surfers = crowds.agg(
        count_distinct("reader_id"), F.sum("surfers")
    ).first()
    # Each link matches at most one row per reader and step.
    may_be_skewed = n_readers > get_hot_key_min_rows(spark)
    partitions = partitions_for(spark, max(links.count(), n_surfers or 0))
    sample_links = _build_link_sampler(beta)
    with pinned(
        skew_join(targets, link_ranges, "page_id", "left"), ["link"], partitions
    ) as target_lookup:
        for _ in range(n_steps):
            sampled_links = sample_links(state)
            if may_be_skewed:
                joined = KeyDistribution.of(sampled_links, "link").join_in_place(
                    sampled_links, target_lookup
                )
            else:
                joined = sampled_links.join(target_lookup, "link")
            by_reader = joined.drop("link").repartition(partitions, "reader_id")
            grouped = by_reader.groupBy(*_PAIR, "first", "degree", "step")
            state, n_rows = store_with_count(
                checkpoint, grouped.agg(F.sum("surfers").alias("surfers"))
            )
            states.append(state)
            if n_rows == 0:
                break
        yield union_all(states[1:]).groupBy(*_PAIR).agg(
            F.sum("surfers").alias("visits")
        )
    release(link_ranges, *states)


def _build_link_sampler(beta: float) -> Step:
    """Build a step that maps the walk state to sampled ``link`` IDs and the surfer count on each.

    A count below one is stochastically rounded to zero or one, which keeps the estimate unbiased.
    """
    n_continuing = col("surfers") * beta
    degree = col("degree")
    should_continue = degree.isNotNull() & (
        n_continuing > hashed_uniform(*_PAIR, "step")
    )
    n_samples = least(greatest(floor(n_continuing), lit(1)), degree)
    sample_index = explode(sequence(lit(0), n_samples - 1)).alias("pick")
    link_offset = floor(
        (col("pick") + hashed_uniform("step", *_PAIR)) * degree / n_samples
    )
    output_columns = [
        (col("step") + 1).alias("step"),
        (col("first") + least(link_offset, degree - 1)).alias("link"),
        (greatest(n_continuing, lit(1.0)) / n_samples).alias("surfers"),
    ]
    return (
        lambda crowds: crowds.filter(should_continue)
        .select("*", sample_index)
        .select("reader_id", *output_columns)
    )
