"""Test that shortest-path searches shuffle adjacency lists rather than one row per link."""

from itertools import product

from linkloom.operators import betweenness
from linkloom.runtime.workspace import checkpoint, materialize
from tests.comparison import assert_same_rows
from tests.shuffles import spy_on_shuffles
from tests.tables import make_link_table, make_page_table

N_PAIRS = 500
LINKS = [*product(range(20), range(20, 40)), *product(range(20, 40), range(20))]


def run_betweenness_estimate(spark):
    links = make_link_table(spark, LINKS)
    pages = make_page_table(spark, range(40))
    return betweenness.estimate_betweenness(links, pages, 40, N_PAIRS).collect()


def test_bfs_level_does_not_shuffle_one_row_per_pair_and_link(spark, monkeypatch):
    monkeypatch.setattr(
        betweenness, "materialize", lambda df: materialize(checkpoint(df))
    )
    shuffles = spy_on_shuffles(monkeypatch)
    assert sum(value for _, value in run_betweenness_estimate(spark)) > 0
    assert max(shuffle.n_rows for shuffle in shuffles) <= 12 * N_PAIRS


def test_splitting_searches_across_tasks_gives_same_result(spark, monkeypatch):
    expected = run_betweenness_estimate(spark)
    monkeypatch.setattr(betweenness, "ROWS_PER_TASK", 1)
    monkeypatch.setattr(betweenness, "partitions_for", lambda *_: 3)
    assert_same_rows(run_betweenness_estimate(spark), expected)
