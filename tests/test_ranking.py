"""Test fixed-iteration PageRank with worked examples, property tests and query plan checks."""

from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when

from linkloom.operators.frames import unpivot_columns
from linkloom.operators.links import explode_adjacency, with_normalized_weights
from linkloom.operators.propagation import advance, index_links
from linkloom.operators.ranking import RankRule, ideal_ranking, taxed_ranking
from linkloom.operators.reports import build_top_report
from linkloom.runtime.session import scoped_settings
from linkloom.runtime.workspace import checkpoint, create_local_table
from linkloom.sources.dump import open_dump
from linkloom.sources.store import GraphStore
from tests.brute_force import exact_ranks
from tests.comparison import assert_same_rows
from tests.tables import make_link_table, make_page_table, write_text_dump

VARIANTS = {"ideal": "ideal", "taxation": "taxation"}

# Each example: link lines, title count, and expected ideal and taxed ranks after 25 iterations.
EXAMPLES = {
    "strongly connected": (
        ["1: 2 3 4", "2: 1 4", "3: 1", "4: 2 3"],
        4,
        {1: 0.333333335817, 2: 0.222222221394, 3: 0.222222221394, 4: 0.222222221394},
        {1: 0.324561403547, 2: 0.225146198818, 3: 0.225146198818, 4: 0.225146198818},
    ),
    "a dead end loses rank": (
        ["1: 2 3 4", "2: 1 4", "4: 2 3"],
        4,
        {1: 0.000092950356, 2: 0.000135468368, 3: 0.000135468368, 4: 0.000135468368},
        {1: 0.082493851965, 2: 0.105867236482, 3: 0.105867236482, 4: 0.105867236482},
    ),
    "a trap hoards rank": (
        ["1: 2 3 4", "2: 1 4", "3: 3", "4: 2 3"],
        4,
        {1: 0.000069712767, 2: 0.000101601276, 3: 0.999727084680, 4: 0.000101601276},
        {1: 0.082493851965, 2: 0.105867236482, 3: 0.705771675071, 4: 0.105867236482},
    ),
    "a chain runs dry": (["1: 2", "2: 3"], 3, {}, {}),
    "an unlinked page drops out": (
        ["1: 2", "2: 3", "3: 2"],
        3,
        {2: 0.666666666667, 3: 0.333333333333},
        {2: 0.339065936617, 3: 0.333333333333},
    ),
    "repeated targets count": (
        ["1: 2 2 3", "2: 1", "3: 1"],
        3,
        {1: 0.666666666667, 2: 0.222222222222, 3: 0.111111111111},
        {1: 0.489120385293, 2: 0.323919743138, 3: 0.186959871569},
    ),
    "each line passes the whole rank": (
        ["1: 2", "1: 3", "2: 1", "3: 1"],
        3,
        {1: 2048, 2: 2048, 3: 2048},
        {1: 75.943086987610, 2: 44.642992345653, 3: 44.642992345653},
    ),
    "untitled pages are ranked": (
        ["1: 2 9", "2: 1", "9: 1"],
        2,
        {1: 0.666666666667, 2: 0.166666666667, 9: 0.166666666667},
        {1: 0.725081673013, 2: 0.383159711030, 9: 0.383159711030},
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_ranks_match_worked_example(spark, tmp_path, name):
    lines, n_titles, expected_ideal, expected_taxed = EXAMPLES[name]
    dump = open_dump(spark, write_text_dump(tmp_path, lines, ["title"] * n_titles))
    ranks = dump.both_rankings().run()
    for variant, expected in (("ideal", expected_ideal), ("taxation", expected_taxed)):
        actual = dict(ranks.select("page_id", variant).dropna().collect())
        assert actual == pytest.approx(expected, abs=1e-12)


_ids = st.integers(0, 7)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    lines=st.lists(
        st.tuples(_ids, st.lists(_ids, max_size=5)), min_size=1, max_size=12
    ),
    n_titles=st.integers(1, 8),
    steps=st.integers(0, 7),
    partitions=st.integers(1, 5),
)
def test_ranks_match_exact_arithmetic_reference(
    spark, lines, n_titles, steps, partitions
):
    adjacency = create_local_table(spark, lines, "src BIGINT, neighbors ARRAY<BIGINT>")
    adjacency = adjacency.repartition(partitions)
    links = explode_adjacency(adjacency).withColumn("share", 1 / col("out_degree"))
    titled_pages = range(1, n_titles + 1)
    ranking = ideal_ranking(links, adjacency, len(lines), "ideal").alongside(
        taxed_ranking(
            links, make_page_table(spark, titled_pages), n_titles, column="taxation"
        )
    )

    lines_per_source = Counter(source for source, _ in lines)
    expected_ideal = exact_ranks(
        lines, {s: Fraction(n, len(lines)) for s, n in lines_per_source.items()}, steps
    )
    uniform = Fraction(1, n_titles)
    expected_taxed = exact_ranks(
        lines,
        dict.fromkeys(titled_pages, uniform),
        steps,
        Fraction(17, 20),
        uniform * 3 / 20,
    )
    assert_same_rows(
        unpivot_columns(ranking.run(steps), VARIANTS, "variant", "rank"),
        [("ideal", page, float(rank)) for page, rank in expected_ideal.items()]
        + [("taxation", page, float(rank)) for page, rank in expected_taxed.items()],
    )


def test_report_breaks_near_ties_by_id_and_leaves_gaps_for_untitled_pages(spark):
    ranks = [(4, 0.1 + 0.2), (3, 0.3), (9, 0.5), (2, 0.3 - 1e-12), (1, 0.2999)]
    titles = [(page, f"page {page}") for page in range(1, 5)]
    report = build_top_report(
        create_local_table(spark, ranks, "page_id BIGINT, rank DOUBLE"),
        create_local_table(spark, titles, "page_id BIGINT, title STRING"),
        k=3,
    )
    assert sorted(report.select("position", "page_id").collect()) == [(2, 2), (3, 3)]


def test_each_iteration_is_reported_before_the_next_starts(spark):
    links = with_normalized_weights(make_link_table(spark, [(1, 2), (2, 3)]))
    reports = []

    def stop_after_two_iterations(report):
        reports.append(report)
        if report.iteration == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        ranking = taxed_ranking(links, make_page_table(spark, [1, 2]), 2, beta=1)
        ranking.run_reporting(10**9, stop_after_two_iterations)
    assert reports == [(1, 2, 1.0), (2, 1, 0.5)]


def test_ranking_recovers_from_lost_cached_blocks_and_shuffle_files(spark):
    links = with_normalized_weights(
        make_link_table(spark, [(1, 2), (1, 3), (2, 3), (3, 1)])
    )
    ranking = taxed_ranking(links, make_page_table(spark, [1, 2, 3]), 3)
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()

    def simulate_executor_loss(report):
        cached_rdd_ids = list(java_context.getPersistentRDDs())
        assert cached_rdd_ids
        for rdd_id in cached_rdd_ids:
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    final_ranks = ranking.run_reporting(3, simulate_executor_loss)
    assert_same_rows(final_ranks, ranking.run(3).collect())


def get_three_step_plan_nodes(ranking):
    with index_links(ranking.links) as index:
        step = ranking.step(index)
        ranks = advance(checkpoint(step(ranking.start)), step, 3)
        stack, node_counts = [ranks._jdf.queryExecution().executedPlan()], Counter()
    while stack:
        children = stack[-1].children()
        node_counts[stack.pop().getClass().getSimpleName()] += 1
        stack += [children.apply(i) for i in range(children.size())]
    return node_counts


@pytest.mark.parametrize("origin", ["dump", "store", "checkpoint"])
def test_each_iteration_shuffles_once_and_reads_links_from_cache(spark, odd, origin):
    ranking = (open_dump if origin == "dump" else GraphStore)(
        spark, odd
    ).taxed_ranking()
    if origin == "checkpoint":
        with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            ranking = replace(ranking, links=checkpoint(ranking.links))
    node_counts = get_three_step_plan_nodes(ranking)
    assert (
        node_counts["InMemoryTableScanExec"]
        == node_counts["ShuffleExchangeExec"]
        == node_counts["SortExec"]
        == 3
    )
    assert node_counts["HashAggregateExec"] == 6
    assert not any("Broadcast" in name or "Python" in name for name in node_counts)


def test_links_with_hot_source_are_read_from_cache(spark, odd, hot_keys):
    node_counts = get_three_step_plan_nodes(GraphStore(spark, odd).taxed_ranking())
    assert node_counts["InMemoryTableScanExec"] == node_counts["SortExec"] == 3
    assert node_counts["ShuffleExchangeExec"] == 6


def test_hot_source_is_spread_across_partitions(spark):
    n_links = 300_000
    src = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    links = spark.range(n_links).select(
        src.alias("src"), (col("id") % 1000).alias("dst")
    )
    with index_links(links) as index:
        partition_sizes = [
            size
            for _, size in index.links.groupBy(spark_partition_id()).count().collect()
        ]
        assert index.follow(make_page_table(spark, [0])).count() == n_links // 3
    assert sum(partition_sizes) == n_links
    assert max(partition_sizes) < 1.6 * n_links / len(partition_sizes)


def test_rejects_invalid_parameters(spark):
    pages = make_page_table(spark, [1])
    with pytest.raises(ValueError, match="beta"):
        RankRule(beta=1.1)
    with pytest.raises(ValueError, match="iterations"):
        taxed_ranking(make_link_table(spark, []), pages, 1).run(-1)
    with pytest.raises(ValueError, match="k must"):
        build_top_report(pages.withColumn("rank", lit(1.0)), pages, k=0)
