"""Test that every large component is contracted before row-level label propagation."""

from itertools import pairwise, permutations

from linkloom.functions.scramble import IdPermutation
from linkloom.operators import components
from tests.comparison import assert_same_rows
from tests.shuffles import spy_on_inputs, spy_on_shuffles
from tests.tables import make_link_table, make_page_table

CORE = range(12)
TRAP = range(20, 30)
LINKERS = range(100, 130)
DEAD_ENDS = range(200, 230)
# Most paths go through page 99, which is not part of any cycle.
LINKS = [
    *permutations(CORE, 2),
    *permutations(TRAP, 2),
    *pairwise([99, 0, 20]),
    *[(page, 99) for page in LINKERS],
    *[(99, page) for page in DEAD_ENDS],
]


def spy_on_searches(monkeypatch):
    monkeypatch.setattr(components, "FEW_PAGES", 5)
    return spy_on_inputs(
        monkeypatch, components, "lowest_reaching", lambda df: df.count()
    )


def test_traps_are_contracted_when_highest_degree_page_is_not_in_cycle(
    spark, monkeypatch
):
    link_counts = spy_on_searches(monkeypatch)
    members_df = components.find_spider_trap_members(make_link_table(spark, LINKS))
    assert_same_rows(
        members_df.select("page_id", "entering_links"), [(page, 1) for page in TRAP]
    )
    assert max(link_counts) == 2


def test_region_search_excludes_intra_component_links(spark, monkeypatch):
    link_counts = spy_on_searches(monkeypatch)
    regions_df = components.bow_tie_decomposition(
        make_link_table(spark, LINKS), make_page_table(spark, [0])
    )
    regions = {"core": CORE, "out": TRAP, "in": [99, *LINKERS], "fringe": DEAD_ENDS}
    expected = [(page, region) for region, pages in regions.items() for page in pages]
    assert_same_rows(regions_df.select("page_id", "region"), expected)
    assert max(link_counts) <= 4 + len(LINKERS) + len(DEAD_ENDS)


def test_intra_component_links_are_never_joined_with_pages(spark, monkeypatch):
    spy_on_searches(monkeypatch)
    join_input_counts = spy_on_inputs(
        monkeypatch, components, "join_ends", lambda df: df.count()
    )
    components.bow_tie_decomposition(
        make_link_table(spark, LINKS), make_page_table(spark, [0])
    )
    assert max(join_input_counts) <= 2 + len(LINKERS) + len(DEAD_ENDS)


def test_core_neighbors_are_contracted_to_one_node_per_direction(spark, monkeypatch):
    link_counts = spy_on_searches(monkeypatch)
    neighbor_links = [
        *[(page, 3) for page in LINKERS],
        *[(4, page) for page in DEAD_ENDS],
    ]
    outer_links = [
        (300, 129),
        (229, 301),
        (128, 302),
        (303, 228),
        (127, 227),
        (304, 305),
    ]
    links_df = make_link_table(
        spark, [*permutations(CORE, 2), *neighbor_links, *outer_links]
    )
    regions_df = components.bow_tie_decomposition(
        links_df, make_page_table(spark, [306])
    )
    regions = {
        "core": CORE,
        "in": [*LINKERS, 300],
        "out": [*DEAD_ENDS, 301],
        "fringe": [302, 303],
        "island": [304, 305, 306],
    }
    expected = [(page, region) for region, pages in regions.items() for page in pages]
    assert_same_rows(regions_df.select("page_id", "region"), expected)
    assert max(link_counts) <= 2 + len(outer_links)


def test_multi_direction_search_shuffles_once_per_step(spark, monkeypatch):
    shuffles = spy_on_shuffles(monkeypatch)
    shuffle_counts = []
    for n_steps in (1, 4):
        shuffles.clear()
        components.lowest_reaching(
            make_link_table(spark, LINKS), ["down", "up"], IdPermutation(0), n_steps
        )
        shuffle_counts.append(len(shuffles))
    assert shuffle_counts[1] - shuffle_counts[0] == 3
