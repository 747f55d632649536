"""Test rank change attribution against a reference computed with exact fractions."""

from fractions import Fraction

import pytest

from linkloom.plans import updates_sql
from linkloom.plans.graph_sql import KNOWN_LINKS_CTE
from linkloom.plans.updates import rank_change_causes
from tests.brute_force import Graph, exact_ranks
from tests.comparison import run_duckdb_query

BETA = Fraction(17, 20)


def expected_last_step(pairs, pages, steps):
    """Return each link's damped rank flow in the last iteration, and the resulting ranks."""
    adjacency = dict(Graph(pairs).targets)
    initial_ranks = dict.fromkeys(pages, Fraction(1, len(pages)))
    previous, final = (
        exact_ranks(
            list(adjacency.items()), initial_ranks, n, BETA, (1 - BETA) / len(pages)
        )
        for n in (steps - 1, steps)
    )
    return {
        (src, dst): BETA * previous.get(src, 0) / len(adjacency[src])
        for src, dst in pairs
    }, final


def test_causes_sum_to_rank_change(spark, odd, hot_keys):
    pages = Graph.of_store(odd).pages
    before = set(
        run_duckdb_query(odd, f"WITH {KNOWN_LINKS_CTE} SELECT src, dst FROM known")
    )
    after = {row[:2] for row in run_duckdb_query(odd, updates_sql.MERGE_LINK_CHANGES)}
    (old_flows, old_ranks), (new_flows, new_ranks) = expected_last_step(
        before, pages, 7
    ), expected_last_step(after, pages, 7)

    def inflow_delta(page, links):
        return sum(
            new_flows.get(link, 0) - old_flows.get(link, 0)
            for link in links
            if link[1] == page
        )

    rows = rank_change_causes(spark, odd, iterations=7).collect()
    assert sorted(row.page_id for row in rows) == sorted(old_ranks | new_ranks)
    for page, *actual in rows:
        deltas = [
            inflow_delta(page, links)
            for links in (after - before, before - after, before & after)
        ]
        residual = new_ranks.get(page, 0) - old_ranks.get(page, 0) - sum(deltas)
        assert actual == pytest.approx(
            [old_ranks.get(page), new_ranks.get(page), *deltas, residual], abs=1e-12
        )
    assert all(any(cause) for cause in list(zip(*rows))[3:])
