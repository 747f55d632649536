"""Test that converged ranks are not reshuffled every iteration while a cycle still converges."""

from random import Random
from statistics import median

from linkloom.operators.steady import compute_steady_state_ranks
from tests.brute_force import Graph
from tests.comparison import assert_same_rows
from tests.shuffles import spy_on_shuffles
from tests.tables import make_link_table, make_page_table


def test_converged_ranks_are_not_reshuffled(spark, monkeypatch):
    rng = Random(1)
    links = [(rng.randrange(1000), rng.randrange(1000, 3000)) for _ in range(9000)]
    graph = Graph([*links, (0, -1), (-1, -2), (-2, -1)])
    shuffles = spy_on_shuffles(monkeypatch)
    tables = make_link_table(spark, graph.links), make_page_table(spark, graph.pages)
    assert_same_rows(
        compute_steady_state_ranks(*tables, tolerance=0.1).ranks,
        graph.steady().items(),
        0.1,
    )
    assert median(shuffle.n_bytes for shuffle in shuffles) < len(graph.pages)
