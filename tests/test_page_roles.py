"""Test dominators, core numbers and betweenness against plain-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from linkloom.operators import cores, gates
from linkloom.operators.betweenness import estimate_betweenness
from tests.comparison import assert_same_rows, run_duckdb_query, collect_rows
from tests.tables import make_link_table, make_page_table


def load_graph(folder):
    pages = {
        page for (page,) in run_duckdb_query(folder, "SELECT page_id FROM page_catalog")
    }
    links = run_duckdb_query(folder, "SELECT src_id, dst_id FROM page_links")
    return [link for link in links if pages.issuperset(link)], pages


def build_adjacency(links):
    adjacency = defaultdict(set)
    for src, dst in links:
        adjacency[src] |= {dst} - {src}
    return adjacency


def symmetrize_links(links):
    return [pair for src, dst in links for pair in ((src, dst), (dst, src))]


def brute_force_dominators(links, root):
    adjacency = build_adjacency(links)

    def find_reachable_without(removed_page):
        visited, frontier = set(), {root} - {removed_page}
        while frontier:
            visited |= frontier
            frontier = (
                {dst for src in frontier for dst in adjacency[src]}
                - visited
                - {removed_page}
            )
        return visited

    reachable = find_reachable_without(None)
    dominated = {
        page: reachable - find_reachable_without(page) - {page} for page in reachable
    }
    for page in reachable:
        dominators = [
            candidate for candidate in reachable if page in dominated[candidate]
        ]
        immediate_dominator = min(
            dominators, key=lambda dominator: len(dominated[dominator]), default=None
        )
        yield page, immediate_dominator, len(dominators), len(dominated[page])


def compute_core_numbers(links, pages):
    neighbors, remaining, k = build_adjacency(symmetrize_links(links)), set(pages), 0
    while remaining:
        peeled = {page for page in remaining if len(neighbors[page] & remaining) <= k}
        yield from ((page, len(neighbors[page]), k) for page in peeled)
        remaining -= peeled
        k += not peeled


def exact_betweenness(links, pages):
    adjacency = build_adjacency(links)
    centrality = dict.fromkeys(pages, 0.0)
    for source in pages:
        bfs_order = [source]
        depth = {source: 0}
        n_paths = Counter([source])
        dependency = Counter()
        for src in bfs_order:
            for dst in adjacency[src]:
                if dst not in depth:
                    depth[dst] = depth[src] + 1
                    bfs_order.append(dst)
                if depth[dst] == depth[src] + 1:
                    n_paths[dst] += n_paths[src]
        for src in reversed(bfs_order[1:]):
            for dst in adjacency[src]:
                if depth[dst] == depth[src] + 1:
                    dependency[src] += (
                        n_paths[src] / n_paths[dst] * (1 + dependency[dst])
                    )
            centrality[src] += dependency[src] / (len(pages) - 1) / (len(pages) - 2)
    return centrality


def assert_betweenness_close(result, expected):
    estimates = dict(collect_rows(result))
    assert estimates.keys() == expected.keys()
    for page, value in expected.items():
        assert abs(estimates[page] - value) <= (0.003 + 0.1 * value if value else 0)
    relative_errors = [
        abs(estimates[page] / value - 1)
        for page, value in expected.items()
        if value >= 0.002
    ]
    assert sum(error <= 0.25 for error in relative_errors) >= 0.9 * len(relative_errors)


def spy_on_calls(monkeypatch, module, name):
    calls, original = [], getattr(module, name)

    def spy(*args, **kwargs):
        calls.append(name)
        return original(*args, **kwargs)

    monkeypatch.setattr(module, name, spy)
    return calls


def test_dominators_converge_quickly_on_deep_graph_with_bidirectional_ring(
    spark, monkeypatch
):
    rng = random.Random(5)
    tree = [(rng.randrange(max(1, page - 6), page), page) for page in range(2, 70)]
    cross_links = [
        (page, max(1, page + rng.randint(-7, 7)))
        for page in rng.sample(range(1, 60), 25)
    ]
    ring = symmetrize_links(pairwise([1, *range(100, 150), 1]))
    links = [(0, 1), (0, 1), (1, 1), (99, 30), *tree, *cross_links, *ring]
    passes = spy_on_calls(monkeypatch, gates, "_moves")
    result = gates.build_dominator_tree(
        make_link_table(spark, links), make_page_table(spark, range(150)), 0
    )
    assert_same_rows(result, brute_force_dominators(links, 0))
    assert len(passes) <= 10


def test_dominator_tree_contains_only_root_when_no_other_page_is_reachable(spark):
    result = gates.build_dominator_tree(
        make_link_table(spark, [(2, 1), (1, 1)]), make_page_table(spark, [1, 2]), 1
    )
    assert collect_rows(result) == [(1, None, 0, 0)]


def test_core_numbers_converge_quickly_on_long_chain_and_ring(spark, monkeypatch):
    chain = pairwise([0, *range(10, 1000)])
    ring = pairwise([1, *range(1000, 1500), 2])
    links = [*combinations(range(5), 2), *chain, *ring]
    run_steps_calls = spy_on_calls(monkeypatch, cores, "run_steps")
    result = cores.core_numbers(
        make_link_table(spark, links), make_page_table(spark, range(1500))
    )
    assert_same_rows(result, compute_core_numbers(links, range(1500)))
    assert len(run_steps_calls) <= 12


def test_betweenness_is_weighted_by_shortest_path_count(spark, hot_keys):
    # Of the four shortest paths from page 0 to page 7, three go through page 5 and one through 6.
    inner_links = [
        (0, 1),
        (0, 2),
        (0, 3),
        (0, 4),
        (1, 5),
        (2, 5),
        (3, 5),
        (4, 6),
        (5, 7),
        (6, 7),
    ]
    outer_links = [
        *[(page, 0) for page in range(10, 40)],
        *[(7, page) for page in range(40, 70)],
    ]
    links = [*inner_links, *outer_links, *[(4, 6)] * 5, (6, 6)]
    pages = range(70)
    result = estimate_betweenness(
        make_link_table(spark, links), make_page_table(spark, pages), len(pages)
    )
    assert_betweenness_close(result, exact_betweenness(links, pages))


@pytest.mark.parametrize(
    ("pages", "links"), [([1, 2], [(1, 2), (2, 1)]), ([1, 2, 3], [])]
)
def test_betweenness_is_zero_for_two_pages_or_no_links(spark, pages, links):
    result = estimate_betweenness(
        make_link_table(spark, links), make_page_table(spark, pages), len(pages)
    )
    assert_same_rows(result, [(page, 0.0) for page in pages])
