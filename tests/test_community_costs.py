"""Test that community detection avoids per-edge shuffles and assigns hubs like any other node."""

from itertools import batched, combinations, pairwise

from linkloom.operators.communities import find_communities
from linkloom.runtime.session import scoped_settings
from tests.comparison import assert_same_rows
from tests.shuffles import spy_on_shuffles
from tests.tables import LARGE_SCALE_SETTINGS, make_link_table, make_page_table


def test_sweep_does_not_shuffle_one_row_per_edge(spark, monkeypatch):
    pages = [*range(-(2**63), -(2**63) + 24), *range(2**63 - 24, 2**63)]
    cliques = list(batched(pages, 12))
    links = [pair for clique in cliques for pair in combinations(clique, 2)]
    links += pairwise(clique[0] for clique in cliques)
    shuffles = spy_on_shuffles(monkeypatch)
    communities_df = find_communities(
        make_link_table(spark, links), make_page_table(spark, pages)
    )
    assert_same_rows(
        communities_df, [(page, clique[0], 12) for clique in cliques for page in clique]
    )
    assert max(shuffle.n_rows for shuffle in shuffles) <= len(pages)


def test_hub_community_is_unchanged_by_hot_key_handling(spark):
    links_df = make_link_table(
        spark, [*[(page, 30) for page in range(30)], *batched(range(20), 2)]
    )
    pages_df = make_page_table(spark, range(31))
    expected = find_communities(links_df, pages_df).collect()
    with scoped_settings(spark, LARGE_SCALE_SETTINGS):
        assert_same_rows(find_communities(links_df, pages_df), expected)
