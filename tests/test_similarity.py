"""Test that similarity joins return exact results despite candidate pruning."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from linkloom.operators import cocitation, similarity
from tests.comparison import assert_same_rows
from tests.tables import make_link_table


def group_links_into_sets(links):
    items_by_page = defaultdict(set)
    for page, item in links:
        if page != item:
            items_by_page[page].add(item)
    return items_by_page


def brute_force_cocitations(links, k):
    in_neighbors = group_links_into_sets(link[::-1] for link in links)
    for page, sources in in_neighbors.items():
        related = sorted(
            (
                -len(sources & other_sources) / len(sources | other_sources),
                other_page,
                len(sources & other_sources),
            )
            for other_page, other_sources in in_neighbors.items()
            if other_page != page and len(sources & other_sources) >= 2
        )
        for position, (neg_jaccard, other_page, n_shared) in enumerate(
            related[:k], start=1
        ):
            yield page, position, other_page, n_shared, -neg_jaccard


def brute_force_near_duplicates(links):
    large_sets = sorted(
        (page, targets)
        for page, targets in group_links_into_sets(links).items()
        if len(targets) >= 10
    )
    for (a, targets_a), (b, targets_b) in combinations(large_sets, 2):
        if 5 * len(targets_a & targets_b) >= 4 * len(targets_a | targets_b):
            yield a, b, len(targets_a & targets_b), len(targets_a & targets_b) / len(
                targets_a | targets_b
            )


@pytest.mark.parametrize(("broad_links", "listed_items"), [(0, 5), (6, 64)])
def test_cocitation_is_exact_with_high_degree_sources(
    spark, hot_keys, monkeypatch, broad_links, listed_items
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 7)
    monkeypatch.setattr(cocitation, "LISTED_ITEMS", listed_items)
    rng = Random(3)
    links = [(src, dst) for src in range(100, 105) for dst in rng.sample(range(80), 60)]
    links += [(rng.randrange(60), rng.randrange(80)) for _ in range(150)]
    result = cocitation.find_top_cocited(make_link_table(spark, links), 5, broad_links)
    assert_same_rows(result, brute_force_cocitations(links, 5))


def test_cocitation_avoids_all_pairs_join_when_two_sources_link_to_every_page(spark):
    n_pages = 50_000
    links = spark.range(n_pages).select(explode(lit([-1, -2])), "id").toDF("src", "dst")
    related_counts = cocitation.find_top_cocited(links, 2).groupBy("related_id").count()
    assert_same_rows(related_counts, [(0, n_pages - 1), (1, n_pages - 1), (2, 2)])


def test_cocitation_prunes_to_k_candidates_per_page_with_high_degree_sources(
    spark, monkeypatch
):
    candidate_counts = []

    def count_shared_spy(pairs, members):
        candidate_counts.append(pairs.count())
        return similarity.count_shared(pairs, members)

    monkeypatch.setattr(cocitation, "count_shared", count_shared_spy)
    rng = Random(5)
    links = [
        (-src, dst) for src in range(1, 21) for dst in rng.sample(range(1000), 500)
    ]
    assert_same_rows(
        cocitation.find_top_cocited(make_link_table(spark, links), 5),
        brute_force_cocitations(links, 5),
    )
    assert sum(candidate_counts) <= 5 * 1000


@pytest.mark.parametrize("digests_collide", [False, True])
def test_near_duplicates_match_brute_force_around_threshold(
    spark, hot_keys, monkeypatch, digests_collide
):
    monkeypatch.setattr(similarity, "TILE_ROWS", 7)
    if digests_collide:
        monkeypatch.setattr(similarity, "_set_digest", lambda item: F.min(item * 0))
        monkeypatch.setattr(similarity, "LISTED_ITEMS", 1)
    rng = Random(4)
    links = []
    for source in range(100, 220):
        template = range(source % 3, source % 3 + (12, 15, 40)[source % 3])
        sampled_targets = rng.sample(
            template, len(template) - rng.choice([0, 0, 1, 2, 3])
        )
        links += [
            (source, dst)
            for dst in sampled_targets + rng.sample(range(99), rng.randrange(3))
        ]
    result = similarity.find_near_duplicate_sources(
        make_link_table(spark, links), 10, Fraction(4, 5)
    )
    assert_same_rows(result, brute_force_near_duplicates(links))
    assert {0.8, 1.0} <= {row.overlap for row in result.collect()}
