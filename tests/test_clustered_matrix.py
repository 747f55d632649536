"""Test that multi-column loops co-locate linked pages and shuffle only cross-block data."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from linkloom.functions.tiles import PropagationStep
from linkloom.operators import matrix
from linkloom.runtime.workspace import checkpoint, holding, create_local_table
from tests.comparison import assert_same_rows
from tests.tables import make_link_table, make_page_table

PAGES = range(1, 4001)
# Each page links to 10 of the 20 pages in its community, and a few link to the next community.
COMMUNITY_LINKS = [
    *[
        (p, (p - 1) // 20 * 20 + offset)
        for p in PAGES
        for offset in Random(p).sample(range(1, 21), 10)
    ],
    *[(page, page + 20) for page in PAGES[:-20:40]],
]


@pytest.fixture(autouse=True)
def four_blocks(monkeypatch):
    monkeypatch.setattr(matrix, "partitions_for", lambda *_: 4)


def propagate_ranks(links, ranks):
    out_degrees = Counter(src for src, _ in links)
    incoming = Counter()
    for src, dst in links:
        if src in ranks:
            incoming[dst] += ranks[src] / out_degrees[src]
    return incoming


def reference_topic_ranks(links, topics, iterations):
    for topic, members in topics.items():
        ranks = dict.fromkeys(members, 1 / len(members))
        for _ in range(iterations):
            ranks = Counter(
                {
                    page: 0.85 * rank
                    for page, rank in propagate_ranks(links, ranks).items()
                }
            )
            ranks.update(
                dict.fromkeys(members, (1 - sum(ranks.values())) / len(members))
            )
        yield from (
            (topic, page, rank, page in members) for page, rank in ranks.items()
        )


def test_clustering_does_not_collapse_star_graph_into_one_block(spark):
    star_links = [link for page in PAGES for link in ((0, page), (page, 0))]
    pages_df = make_page_table(spark, PAGES)
    step = PropagationStep({"x": None}, lambda _, incoming: incoming, ["x"])
    with matrix.link_matrix(
        make_link_table(spark, star_links), pages_df, clustered=True
    ) as tiled_matrix:
        block_sizes = [
            size
            for _, size in tiled_matrix.locate(pages_df)
            .groupBy("block")
            .count()
            .collect()
        ]
        initial_df = pages_df.withColumn("x", lit(1.0))
        assert_same_rows(
            tiled_matrix.repeat(initial_df, step, 0), [(page, 1.0) for page in PAGES]
        )
        assert_same_rows(
            tiled_matrix.repeat(initial_df, step, 1), [(0, float(len(PAGES)))]
        )
    assert len(block_sizes) == 4 and max(block_sizes) < 0.55 * len(PAGES)


def test_cached_rows_are_recomputed_after_block_loss(spark):
    with matrix.loop_settings(spark, 2), holding() as cache:
        cached_df = cache(spark.range(10).repartition("id"))
        checkpoint(cached_df.union(cached_df))
        block_manager_master = (
            spark.sparkContext._jsc.sc().env().blockManager().master()
        )
        block_manager_master.removeRdd(cached_df._jdf.logicalPlan().rdd().id(), True)
        assert cached_df.count() == 10
