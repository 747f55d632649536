"""Test that approximate results stay within their error bounds."""

import json
import logging
from itertools import pairwise

import pytest

from linkloom.operators.steady import compute_steady_state_ranks
from linkloom.plans import dump_ranks_sql, updates_sql
from linkloom.plans.dump_ranks import top_pages_estimate
from linkloom.plans.explain import rank_percentiles
from linkloom.plans.updates import RankedGraph, ranks_refresh_after_changes
from tests.brute_force import Graph
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.tables import make_link_table, make_page_table, write_tables


def test_error_bound_holds_at_chain_end_and_warm_start_converges_faster(spark):
    graph = Graph(
        [(page, 1000) for page in range(300)] + [*pairwise([*range(1000, 1030), 1027])]
    )
    links_df = make_link_table(spark, graph.links)
    pages_df = make_page_table(spark, graph.pages)
    cold_run = compute_steady_state_ranks(links_df, pages_df, beta=0.7)
    assert cold_run.error_bound <= 1e-3
    assert_same_rows(
        cold_run.ranks, graph.steady(0.7).items(), rel_tol=cold_run.error_bound
    )
    warm_run = compute_steady_state_ranks(
        links_df, pages_df, beta=0.7, previous=cold_run.ranks
    )
    assert warm_run.steps < cold_run.steps / 2
    assert_same_rows(warm_run.ranks, graph.steady(0.7).items(), rel_tol=1e-3)


def test_refreshed_ranks_match_full_recompute(spark, odd, tmp_path):
    stored_graph = Graph.of_store(odd)
    old_graph = Graph(set(stored_graph.links), stored_graph.pages)
    pairs = [row[:2] for row in run_duckdb_query(odd, updates_sql.MERGE_LINK_CHANGES)]
    new_ranks = Graph(
        [pair for pair in pairs if set(pair) <= set(old_graph.pages)], old_graph.pages
    ).steady()
    refreshed_df = ranks_refresh_after_changes(spark, odd, graph=str(tmp_path))
    expected = [
        (page, rank, new_ranks[page]) for page, rank in old_graph.steady().items()
    ]
    assert_same_rows(refreshed_df, expected, rel_tol=1e-3)
    assert_same_rows(
        RankedGraph(spark, str(tmp_path)).ranks.read(), new_ranks.items(), rel_tol=1e-3
    )


def assert_accurate_top_pages(spark, folder, k):
    true_ranks = dict(run_duckdb_query(folder, dump_ranks_sql.RANKS_TAXATION))
    rows = sorted(top_pages_estimate(spark, folder, k=k).collect())
    assert [row.position for row in rows] == list(range(1, min(k, len(true_ranks)) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.rank_estimate, row.page_id))
    cutoff_rank = sorted(true_ranks.values(), reverse=True)[len(rows) - 1]
    for row in rows:
        assert true_ranks[row.page_id] >= 0.8 * cutoff_rank
        assert row.rank_estimate == pytest.approx(true_ranks[row.page_id], rel=0.15)


def test_top_pages_estimate_traverses_fewer_links(spark, larger_sample, caplog):
    with caplog.at_level(logging.INFO, "linkloom"):
        assert_accurate_top_pages(spark, larger_sample, 100)
    [(n_traversed,)] = [
        record.args for record in caplog.records if "estimated" in record.msg
    ]
    assert n_traversed < 2 / 3 * 25 * len(Graph.of_dump(larger_sample).links)


@pytest.mark.parametrize(
    "links",
    [
        [
            *[(page, page) for page in range(1, 1001)],
            *pairwise([*range(1001, 1013), 1]),
        ],
        [
            *[(page, 990) for page in range(2, 990)],
            *pairwise([*range(990, 1013), 1, 1]),
        ],
    ],
    ids=["a chain runs dry", "rank arrives late"],
)
def test_top_pages_estimate_handles_rank_change_after_plateau(spark, tmp_path, links):
    lines = [f"{src}: {dst}" for src, dst in links]
    titles = [(position, "") for position in range(1012)]
    folder = write_tables(tmp_path, link_lines=enumerate(lines), title_lines=titles)
    assert_accurate_top_pages(spark, folder, 100)


def test_top_pages_estimate_on_edge_case_tables(spark, odd):
    assert_accurate_top_pages(spark, odd, 100)


def test_top_pages_estimate_excludes_stable_page_that_later_drops_out(spark, tmp_path):
    lines = ["1: 2", "2: 1"]
    for chain_start in range(100, 500, 25):
        lines += [
            f"{src}: {dst}"
            for src, dst in pairwise([*range(chain_start, chain_start + 22), 3])
        ]
    titles = [(position, "") for position in range(500)]
    folder = write_tables(tmp_path, link_lines=enumerate(lines), title_lines=titles)
    assert_accurate_top_pages(spark, folder, 1)


def test_rank_percentiles_are_within_tolerance(spark, larger_sample):
    ranks = sorted(
        rank
        for _, rank in run_duckdb_query(larger_sample, dump_ranks_sql.RANKS_TAXATION)
    )
    rows = sorted(rank_percentiles(spark, larger_sample).collect())
    assert [row.permille for row in rows] == [10, 100, 250, 500, 750, 900, 990, 999]
    for permille, threshold in rows:
        expected_pos, tolerance = len(ranks) * permille / 1000, 0.0005 * len(ranks) + 1
        nearby_ranks = [
            rank
            for pos, rank in enumerate(ranks, 1)
            if abs(pos - expected_pos) <= tolerance
        ]
        assert pytest.approx(threshold, rel=1e-9) in nearby_ranks


def count_within_hops(depths, max_hops):
    return sum(0 < depth <= max_hops for depth in depths.values())
