"""Brute-force reference implementations of the graph algorithms, for small graphs."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from fractions import Fraction

import numpy as np

from linkloom.plans.graph_sql import INTERNAL_LINKS_CTE, LINES_CTE
from tests.comparison import run_duckdb_query

Link = tuple[int, int]


class Graph:
    """A directed multigraph."""

    def __init__(self, links: Iterable[Link], pages: Iterable[int] = ()) -> None:
        self.links = list(links)
        self.pages = sorted({*pages, *[page for link in self.links for page in link]})
        self.targets: dict[int, list[int]] = defaultdict(list)
        for src, dst in self.links:
            self.targets[src].append(dst)

    @classmethod
    def of_store(cls, data_dir: str) -> Graph:
        pages = [
            page
            for (page,) in run_duckdb_query(
                data_dir, "SELECT page_id FROM page_catalog"
            )
        ]
        return cls(
            run_duckdb_query(
                data_dir, f"WITH {INTERNAL_LINKS_CTE} SELECT * FROM internal"
            ),
            pages,
        )

    @classmethod
    def of_dump(cls, data_dir: str) -> Graph:
        sources = [
            page
            for (page,) in run_duckdb_query(
                data_dir, f"WITH {LINES_CTE} SELECT src FROM lines"
            )
        ]
        [(n_titles,)] = run_duckdb_query(data_dir, "SELECT count(*) FROM title_lines")
        links = run_duckdb_query(
            data_dir, f"WITH {LINES_CTE} SELECT src, dst FROM links"
        )
        return cls(links, [*sources, *range(1, n_titles + 1)])

    def reversed(self) -> Graph:
        return Graph([(dst, src) for src, dst in self.links], self.pages)

    def undirected(self) -> Graph:
        return Graph(self.links + self.reversed().links, self.pages)

    def depths(self, *sources: int) -> dict[int, int]:
        """Return the BFS distance from the nearest of ``sources`` to each reachable page."""
        depths = dict.fromkeys(sources, 0)
        queue = list(depths)
        for page in queue:
            for target in self.targets[page]:
                if target not in depths:
                    depths[target] = depths[page] + 1
                    queue.append(target)
        return depths

    def components(self) -> dict[int, frozenset[int]]:
        """Map each page to its strongly connected component."""
        reverse_graph, scc_by_page = self.reversed(), {}
        for page in self.pages:
            if page not in scc_by_page:
                members = frozenset(
                    self.depths(page).keys() & reverse_graph.depths(page).keys()
                )
                scc_by_page.update(dict.fromkeys(members, members))
        return scc_by_page

    def steady(
        self, beta: float = 0.85, teleport_set: Iterable[int] | None = None
    ) -> dict[int, float]:
        """Return steady-state PageRank, teleporting to ``teleport_set`` (default: all pages)."""
        teleport_set = set(self.pages if teleport_set is None else teleport_set)
        page_index = {page: i for i, page in enumerate(self.pages)}
        src, dst = (
            np.array([page_index[link[end]] for link in self.links], int)
            for end in (0, 1)
        )
        weights = 1 / np.bincount(src)[src]
        ranks = teleport = np.array(
            [page in teleport_set for page in self.pages]
        ) / len(teleport_set)
        for _ in range(600):
            contributions = beta * np.bincount(
                dst, ranks[src] * weights, len(self.pages)
            )
            ranks = contributions + (1 - contributions.sum()) * teleport
        return dict(zip(self.pages, ranks.tolist()))

    def modularity(self, community: dict[int, int]) -> float:
        edges = {frozenset(link) for link in self.links if link[0] != link[1]}
        n_internal = sum(len({community[page] for page in edge}) == 1 for edge in edges)
        volumes = Counter(community[page] for edge in edges for page in edge)
        return n_internal / len(edges) - sum(
            (v / (2 * len(edges))) ** 2 for v in volumes.values()
        )


def exact_ranks(
    adjacency: Sequence[tuple[int, Sequence[int]]],
    initial_ranks: dict[int, Fraction],
    n_iterations: int,
    beta: Fraction = Fraction(1),
    teleport: Fraction = Fraction(0),
) -> dict[int, Fraction]:
    """Run a fixed number of PageRank iterations using exact rational arithmetic."""
    ranks = initial_ranks
    for _ in range(n_iterations):
        contributions: dict[int, Fraction] = defaultdict(Fraction)
        for source, targets in adjacency:
            for target in targets if source in ranks else ():
                contributions[target] += ranks[source] / len(targets)
        ranks = {page: beta * total + teleport for page, total in contributions.items()}
    return ranks
