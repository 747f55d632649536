"""Small edge-case datasets for all input tables. All rows, including malformed ones, are synthetic."""

from __future__ import annotations

from itertools import pairwise
from random import Random

from tests.tables import timestamp_at

LOWEST, HIGHEST = -(2**63), 2**63 - 1
HOT_SOURCE, HOT_TARGET = 3, 7

EDGE_CASE_LINK_LINES = [
    "",
    " \t ",
    "5",
    "5 6 7",
    ":2",
    "a: 1",
    "1 2: 3",
    "-1: 2",
    "1: +2",
    "1: 2,3",
    "1: b",
    "1: 1234567890123456789",
    "1234567890123456789: 1",
    "1:\N{NO-BREAK SPACE}2",
    "1: \N{FULLWIDTH DIGIT TWO}",
    "1: 2\N{LINE SEPARATOR}",
    "9:",
    "99: ",
    " 007 :\t8  009 \x01",
    "11:12:not read",
    "12: 12 12 0 999999999999999999",
    "0: 1 2",
]
EDGE_CASE_TITLES = [
    "\N{BYTE ORDER MARK}Harbor_first",
    "",
    "",
    " padded\tHARBOR ",
    'Comma,_"quote"_(harbor)\\',
    "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}sle_\N{KELVIN SIGN}ey_HaRbOrside",
    "\N{DESERET CAPITAL LETTER LONG I}_harbor_harbor",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}\N{NEXT LINE}1999",
]
ANCHORS = [None, "", " \t", "Home", " home  ", "HOME\npage", "\N{OHM SIGN}", "z" * 3000]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for each input table, keyed by table name."""
    rng = Random(11)
    return {
        **_make_dump_tables(rng),
        **_make_store_tables(rng),
        "link_changes": _make_link_changes(rng),
    }


def _make_graph(rng: Random) -> list[tuple[int, int]]:
    """Build the edge list of a graph with a 30-page core that includes two hot keys.

    The graph also has chains, spider traps, a link farm and a disconnected component.
    """
    core = range(1, 31)
    links = [(rng.choice(core), rng.choice(core)) for _ in range(90)]
    links += pairwise([1, *range(31, 38)])
    links += pairwise([*range(38, 43), 2])
    links += pairwise([4, 43, 44, 45, 43])
    links += [(5, 46), (46, 46), (47, 48), (48, 47), (40, 49)]
    links += [
        (farm_page, target) for farm_page in (50, 51, 52) for target in range(1, 13)
    ]
    links += [(53, target) for target in range(1, 16)]
    links += [(54, target) for target in range(1, 17)]
    n_hot_links = len(links)
    links += [
        (HOT_SOURCE, rng.choice([8, rng.choice(core)])) for _ in range(n_hot_links)
    ]
    links += [(rng.choice(core), HOT_TARGET) for _ in range(n_hot_links)]
    return links


def _make_dump_tables(rng: Random) -> dict[str, list[tuple]]:
    adjacency: dict[int, list[int]] = {}
    for src, dst in _make_graph(rng):
        adjacency.setdefault(src, []).append(dst)
    lines = [f"{src}: {' '.join(map(str, dsts))}" for src, dsts in adjacency.items()]
    lines += [lines[0], "2: 30", *EDGE_CASE_LINK_LINES]
    rng.shuffle(lines)
    lines.insert(0, "\N{BYTE ORDER MARK}1: 2")
    words = ["Harbor", "ridge", "Old", "mill"]
    titles = EDGE_CASE_TITLES + ["_".join(rng.sample(words, 2)) for _ in range(44)]
    tables = {
        "link_lines": [(7 * idx, line) for idx, line in enumerate(lines)],
        "title_lines": [(3 * idx + 2**33, title) for idx, title in enumerate(titles)],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_store_tables(rng: Random) -> dict[str, list[tuple]]:
    redirects = dict(pairwise([*range(60, 70), 6]))
    redirects |= {70: 70, 71: 72, 72: 73, 73: 72, 74: 75, 75: 999, 20: 21}
    page_ids = [*range(0, 76), -5, LOWEST, HIGHEST]
    titles = [None, "two\r\nlines", "Same", "Same", *EDGE_CASE_TITLES]
    catalog = [
        (
            page_id,
            rng.choice(titles),
            redirects.get(page_id),
            rng.choice([None, -1, 0, 3, 3, 900]),
        )
        for page_id in page_ids
    ]
    edges = _make_graph(rng) + [
        (1, LOWEST),
        (LOWEST, HIGHEST),
        (HIGHEST, 1),
        (-5, 2),
        (6, 60),
    ]
    edges += [
        (9, 63),
        (9, 71),
        (9, 74),
        (61, 2),
        (None, 1),
        (1, None),
        (None, None),
        (888, 1),
    ]
    edges += [
        (source, missing_id) for source in (1, 2, 2, 888) for missing_id in (888, 999)
    ]
    links = [
        (*edge, rng.choice(ANCHORS), rng.choice([None, -4, 0, 0, 1, 50]))
        for edge in edges
    ]
    links += [links[0], (10, 11, "most followed", HIGHEST)]
    referenced_ids = [*page_ids, 999]
    verdicts = ["good", "good", "good", "spam", "unsure", "SPAM", None]
    return {
        "page_catalog": catalog,
        "page_links": links,
        "topics": [(1, "Ports"), (2**40, "Hills"), (3, "Unused")],
        "page_topics": [
            (rng.choice(referenced_ids), rng.choice([1, 1, 1, 2**40, 77, None]))
            for _ in range(70)
        ],
        "page_reviews": [
            (
                review_id,
                rng.choice(referenced_ids),
                rng.choice(verdicts),
                timestamp_at(days=rng.randrange(3)),
            )
            for review_id in range(70)
        ],
        "bookmarks": [
            (1, 1),
            (1, 1),
            (1, 40),
            (2, 37),
            (3, 999),
            (4, 47),
            (4, 5),
            (5, HOT_SOURCE),
        ],
    }


def _make_link_changes(rng: Random) -> list[tuple]:
    page_ids = [*range(1, 12), 999, None]
    change_types = ["add", "add", "remove", "remove", "ADD", "touch", None]
    minute_offsets = range(-180, 180, 20)
    events = [
        tuple(map(rng.choice, (page_ids, page_ids, change_types, minute_offsets)))
        for _ in range(150)
    ]
    events += [
        (1, 2, rng.choice(change_types[:4]), rng.randrange(8) * 30) for _ in range(90)
    ]
    events += [(source, 55, "add", 600 + 4 * source) for source in range(1, 15)]
    events += [(21, 22, "add", 59), (21, 22, "remove", 119), (23, 24, "add", 0)]
    events += [(23, 24, "remove", 60.001), (25, 26, "add", 30_000), (1, 3, "add", None)]
    rng.shuffle(events)
    changes = [
        (
            change_id,
            src,
            dst,
            change_type,
            None if minute_offset is None else timestamp_at(minutes=minute_offset),
            timestamp_at(
                minutes=(minute_offset or 0) + rng.choice([-1, 0, 10, 11, 50_000])
            ),
        )
        for change_id, (src, dst, change_type, minute_offset) in enumerate(events)
    ]
    return changes + rng.sample(changes, 30)
