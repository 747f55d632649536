"""Check components, BFS depths, dead-end removal and redirects against brute-force results."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from linkloom.operators.components import (
    connected_components,
    strongly_connected_components,
)
from linkloom.operators.propagation import LinkIndex
from linkloom.plans import profile_sql
from linkloom.plans.profile import resolve_redirects
from tests.brute_force import Graph
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.tables import make_link_table, make_page_table, write_tables


def label_components(components):
    return [(page, min(members), len(members)) for page, members in components.items()]


@pytest.fixture(scope="module")
def stringy():
    """Return a graph with a long cycle, a long path, chained 3-cycles and sparse random links."""
    rng = Random(5)
    links = [*pairwise([*range(300), 0]), *pairwise(range(1000, 1300)), (150, 1000)]
    for start in range(2000, 2060, 3):
        links += pairwise([start, start + 1, start + 2, start, start + 3])
    links += [(-rng.randrange(200), -rng.randrange(200)) for _ in range(280)]
    return Graph(links, [5000])


def test_strongly_connected_components_on_high_diameter_graph(spark, stringy):
    actual_df = strongly_connected_components(
        make_link_table(spark, stringy.links), make_page_table(spark, stringy.pages)
    )
    assert_same_rows(actual_df, label_components(stringy.components()))


def test_connected_components_on_high_diameter_graph(spark, stringy):
    actual_df = connected_components(
        make_link_table(spark, stringy.links), make_page_table(spark, stringy.pages)
    )
    assert_same_rows(actual_df, label_components(stringy.undirected().components()))


def expected_depths(graph):
    in_degrees = Counter(dst for _, dst in graph.links)
    depths = graph.depths(min(graph.pages, key=lambda page: (-in_degrees[page], page)))
    predecessors = graph.reversed().targets
    parents = {
        page: min(
            (src for src in predecessors[page] if depths.get(src) == depth - 1),
            default=None,
        )
        for page, depth in depths.items()
    }
    return [(page, depths.get(page), parents.get(page)) for page in graph.pages]


@pytest.fixture
def steps(monkeypatch):
    """Spy on `LinkIndex.follow` and return a list that records one entry per call."""
    calls, original_follow = [], LinkIndex.follow

    def follow_spy(index, pages):
        calls.append(index)
        return original_follow(index, pages)

    monkeypatch.setattr(LinkIndex, "follow", follow_spy)
    return calls


def expected_restored_ranks(graph):
    remaining, removal_rounds = set(graph.pages), {}
    while dead_ends := {
        page for page in remaining if remaining.isdisjoint(graph.targets[page])
    }:
        removal_rounds |= dict.fromkeys(
            dead_ends, max(removal_rounds.values(), default=0) + 1
        )
        remaining -= dead_ends
    subgraph = Graph([link for link in graph.links if link[1] in remaining], remaining)
    ranks = {page: 1 / len(remaining) for page in remaining}
    for _ in range(25):
        contributions = Counter()
        for src, dst in subgraph.links:
            contributions[dst] += ranks[src] / len(subgraph.targets[src])
        ranks = {
            page: 0.85 * contributions[page] + 0.15 / len(remaining)
            for page in remaining
        }
    predecessors = graph.reversed().targets
    for page in reversed(removal_rounds):
        ranks[page] = sum(
            (ranks[src] / len(graph.targets[src]) for src in predecessors[page]), 0.0
        )
    return [(page, removal_rounds.get(page), ranks[page]) for page in graph.pages]


def test_resolve_redirects_handles_long_chains_and_cycles(spark, tmp_path, hot_keys):
    redirects = {page: page - 1 for page in range(1, 150)} | {0: None}
    redirects |= dict(pairwise([*range(200, 264), 232])) | dict(
        pairwise(range(300, 340))
    )
    redirects |= dict.fromkeys(range(400, 600), 149)
    catalog = [(page, None, target) for page, target in redirects.items()]
    folder = write_tables(tmp_path, page_catalog=catalog)
    assert_matches_sql(
        resolve_redirects(spark, folder), profile_sql.RESOLVE_REDIRECTS, folder
    )
