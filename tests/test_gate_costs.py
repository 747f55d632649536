"""Test that pages whose depth or immediate dominator is final are pruned from later iterations."""

from itertools import pairwise

from pyspark.sql.functions import col

from linkloom.operators import gates, waves
from tests.comparison import assert_same_rows
from tests.shuffles import spy_on_inputs
from tests.tables import make_link_table, make_page_table


def test_converged_subtree_is_pruned_from_later_passes(spark, monkeypatch):
    leaves = range(10, 100)
    links = [(0, 1), (0, 2), (1, 3), (2, 3), (0, 4), *[(4, page) for page in leaves]]
    row_counts = spy_on_inputs(monkeypatch, gates, "_ladder", lambda df: df.count())
    tree_df = gates.build_dominator_tree(
        make_link_table(spark, links), make_page_table(spark, range(100)), 0
    )
    top_level_rows = [
        (0, None, 0, 94),
        (1, 0, 1, 0),
        (2, 0, 1, 0),
        (3, 0, 1, 0),
        (4, 0, 1, 90),
    ]
    assert_same_rows(tree_df, [*top_level_rows, *[(page, 4, 2, 0) for page in leaves]])
    assert row_counts == [95, 2]


def test_bfs_prunes_visited_pages_when_some_are_unreachable(spark, monkeypatch):
    links = [*[(0, page) for page in range(10, 100)], *pairwise([*range(9), 10])]
    pages_df = make_page_table(spark, range(120)).withColumn(
        "is_start", col("page_id") == 0
    )
    row_counts = spy_on_inputs(monkeypatch, waves, "advance", lambda df: df.count())
    depths_df = waves.compute_click_depths(
        make_link_table(spark, links), pages_df
    ).select("page_id", "depth")
    expected_depths = dict(enumerate(range(9))) | dict.fromkeys(range(10, 100), 1)
    assert_same_rows(
        depths_df, [(page, expected_depths.get(page)) for page in range(120)]
    )
    assert row_counts == [120, 25]
