"""Tests for unweighted rankings, which split rank evenly without sorting links to assign shares."""

from collections import Counter

import pytest
from linkloom.operators import ranking
from tests.comparison import assert_same_rows
from tests.tables import timestamp_at, make_link_table, make_page_table


def test_unweighted_links_split_rank_evenly_with_duplicates_and_hot_source(
    spark, hot_keys
):
    links = [
        *[(0, page % 30) for page in range(100)],
        (1, 2),
        (1, 2),
        (1, 1),
        (2, 40),
        (41, 3),
    ]
    out_degrees = Counter(src for src, _ in links)
    expected = Counter()
    for src, dst in links[:-1]:
        expected[dst] += 0.25 / out_degrees[src]
    tables = make_link_table(spark, links), make_page_table(spark, range(4))
    assert_same_rows(
        ranking.taxed_ranking(*tables, 4, beta=1.0).run(1), expected.items()
    )
