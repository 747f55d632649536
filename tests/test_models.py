"""Test model quality on held-out data and check for data leakage."""

import json
import math
from random import Random

import numpy as np
import pytest
from linkloom.learning.logistic import LogisticModel
from linkloom.learning.suggestions import FEATURES, CandidatePaths
from tests.brute_force import Graph
from tests.comparison import assert_same_rows, run_duckdb_query
from tests.tables import timestamp_at, make_link_table


@pytest.fixture
def metrics(tmp_path):
    return tmp_path / "metrics.json"


def assert_metrics_match(metrics_path, **expected):
    assert json.loads(metrics_path.read_text()) == pytest.approx(expected)


def pairwise_auc(positive_scores, negative_scores):
    return (
        np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores))) / 2 + 0.5
    )


def query_added_links(folder):
    return run_duckdb_query(
        folder,
        """
        SELECT src_id, dst_id, changed_at FROM link_changes
        WHERE change_kind = 'add' AND changed_at IS NOT NULL AND src_id <> dst_id
          AND src_id IN (SELECT page_id FROM page_catalog)
          AND dst_id IN (SELECT page_id FROM page_catalog)""",
    )


def test_suggestions_match_brute_force_top_k(spark, hot_keys):
    rng = Random(8)
    links = {(rng.randrange(120), rng.randrange(120)) for _ in range(300)}
    links |= {(0, page) for page in range(120)} | {
        (page, 0) for page in range(0, 120, 2)
    }
    graph = Graph(link for link in links if link[0] != link[1])
    out_neighbors = graph.targets
    in_neighbors = graph.reversed().targets
    model = LogisticModel(0.0, dict(zip(FEATURES, (-1.0, -1.0, -1.0, -0.5, -0.3))))
    expected = []
    for src in graph.pages:
        candidates = [
            (dst, -1 - math.log(len(in_neighbors[src]))) for dst in in_neighbors[src]
        ]
        for via in out_neighbors[src]:
            log_odds = (
                -math.log(len(out_neighbors[src]))
                - math.log(len(out_neighbors[via]) or 1) / 2
            )
            candidates += [(dst, log_odds) for dst in out_neighbors[via]]
        best_scores = {
            dst: log_odds - 0.3 * math.log1p(len(in_neighbors[dst]))
            for dst, log_odds in sorted(candidates)
            if dst != src and dst not in out_neighbors[src]
        }
        top_targets = sorted(best_scores, key=lambda dst: (-best_scores[dst], dst))[:3]
        expected += [
            (src, position, dst, best_scores[dst])
            for position, dst in enumerate(top_targets, 1)
        ]
    assert_same_rows(
        CandidatePaths(make_link_table(spark, graph.links)).suggest(model, 3), expected
    )
