"""Check that multi-column rankings run in place on a clustered matrix with unchanged results."""

from random import Random

import pytest
from pyspark.sql.functions import col

from linkloom.operators import matrix
from linkloom.operators.ranking import RankRule, build_uniform_ranking
from linkloom.runtime.workspace import create_local_table
from tests.comparison import assert_same_rows
from tests.shuffles import spy_on_shuffle_bytes
from tests.tables import make_link_table, make_page_table
from tests.test_clustered_matrix import COMMUNITY_LINKS, PAGES, propagate_ranks

BETAS = (0.5, 0.7, 0.85, 0.95)


@pytest.fixture(autouse=True)
def four_blocks(monkeypatch):
    monkeypatch.setattr(matrix, "partitions_for", lambda *_: 4)


def build_rank_rules(betas, n_pages):
    return [
        RankRule.taxed(n_pages, beta, f"rank_{index}")
        for index, beta in enumerate(betas)
    ]


def test_beta_sweep_shuffles_under_four_bytes_per_rank_per_iteration(
    spark, monkeypatch
):
    links = [*COMMUNITY_LINKS, (1, -1), (-1, -2), (-3, 2)]
    rank_columns = []
    for beta in BETAS:
        ranks, teleport = dict.fromkeys(PAGES, 1 / len(PAGES)), (1 - beta) / len(PAGES)
        for _ in range(25):
            ranks = {
                page: beta * rank + teleport
                for page, rank in propagate_ranks(links, ranks).items()
            }
        rank_columns.append(ranks)
    expected = [
        (page, *[ranks[page] for ranks in rank_columns]) for page in rank_columns[0]
    ]

    get_shuffle_bytes = spy_on_shuffle_bytes(monkeypatch)
    pages_df = make_page_table(spark, PAGES)
    rules = build_rank_rules(BETAS, len(PAGES))
    ranking = build_uniform_ranking(
        make_link_table(spark, links), pages_df, len(PAGES), *rules
    )
    assert_same_rows(ranking.run(25), expected, rel_tol=1e-12)
    assert 0 < get_shuffle_bytes() < 4 * len(BETAS) * 25 * len(PAGES)


def test_beta_sweep_matches_join_based_ranking_with_null_shares_and_retained_pages(
    spark, hot_keys, monkeypatch
):
    monkeypatch.setattr(matrix, "MIN_CLUSTERED_MOVES", 1)
    rng = Random(7)
    pairs = [(rng.randrange(40), rng.randrange(10, 60)) for _ in range(70)]
    pairs += [(11, page) for page in range(30, 70)] * 4
    rows = [(*pair, rng.choice([None, 0.0, 0.25, 0.5])) for pair in pairs]
    links_df = create_local_table(spark, rows, "src BIGINT, dst BIGINT, share DOUBLE")
    initial_pages_df = make_page_table(spark, [*range(50), 65, 99])
    ranking = build_uniform_ranking(
        links_df, initial_pages_df, 50, *build_rank_rules(BETAS, 50)
    )
    ranking = ranking.keeping(make_page_table(spark, [0, 11, 65, 99]))
    join_ranks_df = ranking.history(3).filter(col("iteration") == 3).drop("iteration")
    expected_df = join_ranks_df.dropna(how="all", subset=join_ranks_df.columns[1:])
    assert_same_rows(ranking.run(3), expected_df.collect(), rel_tol=1e-12)
