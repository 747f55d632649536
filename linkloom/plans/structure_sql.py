"""DuckDB SQL equivalents of the graph structure analysis jobs."""

from linkloom.plans.graph_sql import (
    DUMP_CTE,
    IDEAL_RANKS_CTE,
    INTERNAL_LINKS_CTE,
    LINES_CTE,
)

_REVERSED = "(SELECT dst AS src, src AS dst FROM links)"
_EITHER_WAY = "(SELECT src, dst FROM links UNION SELECT dst, src FROM links)"


def _reachable_cte(name: str, start: str, links: str) -> str:
    """Build the CTE ``name`` of the ``start`` pages and all pages they reach via ``links``."""
    return f"""
{name}(page_id) AS (({start}) UNION SELECT dst FROM {name} JOIN {links} ON src = page_id)"""


# Find the strongly connected component of the page with the highest in-degree first, then derive
# the other components from the transitive closure of the remaining graph.
_STRONG_COMPONENTS = f"""
hub AS MATERIALIZED (SELECT dst FROM links GROUP BY dst ORDER BY count(*) DESC LIMIT 1),
{_reachable_cte("ahead", "FROM hub", "links")}, {_reachable_cte("behind", "FROM hub", _REVERSED)},
giant AS MATERIALIZED (FROM ahead INTERSECT FROM behind),
rest AS MATERIALIZED (FROM links WHERE src NOT IN (FROM giant) AND dst NOT IN (FROM giant)),
paths(first, last) AS (
  SELECT page_id, page_id FROM ids UNION SELECT first, dst FROM paths JOIN rest ON src = last),
components AS MATERIALIZED (
  SELECT there.first AS page_id,
         CASE WHEN there.first IN (FROM giant) THEN (SELECT min(page_id) FROM giant)
              ELSE min(there.last) END AS component_id
  FROM paths there JOIN paths back ON back.first = there.last AND back.last = there.first
  GROUP BY there.first)"""

SPIDER_TRAPS = f"""
WITH RECURSIVE {LINES_CTE}, {IDEAL_RANKS_CTE},
ids AS (SELECT src AS page_id FROM links UNION SELECT dst FROM links),
{_STRONG_COMPONENTS},
crossings AS MATERIALIZED (
  SELECT s.component_id AS origin, d.component_id AS goal
  FROM links JOIN components s ON s.page_id = src JOIN components d ON d.page_id = dst)
SELECT component_id AS trap_id, count(*) AS n_pages,
       (SELECT count(*) FROM crossings WHERE goal = component_id AND origin <> goal)
         AS entering_links,
       coalesce(sum(rank), 0) AS rank_held
FROM components LEFT JOIN ideal USING (page_id)
WHERE component_id IN (SELECT origin FROM crossings GROUP BY origin HAVING bool_and(origin = goal))
GROUP BY component_id"""

BOW_TIE_REGIONS = f"""
WITH RECURSIVE {INTERNAL_LINKS_CTE}, links AS (FROM internal),
ids AS (SELECT page_id FROM page_catalog),
{_STRONG_COMPONENTS},
core AS MATERIALIZED (
  SELECT component_id FROM components GROUP BY 1 ORDER BY count(*) DESC, component_id LIMIT 1),
{_reachable_cte("upstream", "FROM core", _REVERSED)}, {_reachable_cte("downstream", "FROM core", "links")},
{_reachable_cte("joined", "FROM core", _EITHER_WAY)}
SELECT page_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
       CASE WHEN component_id IN (FROM core) THEN 'core' WHEN page_id IN (FROM upstream) THEN 'in'
            WHEN page_id IN (FROM downstream) THEN 'out' WHEN page_id IN (FROM joined) THEN 'fringe'
            ELSE 'island' END AS region
FROM components"""

LINK_ISLANDS = f"""
WITH RECURSIVE {DUMP_CTE},
ids AS (SELECT page_id FROM pages UNION SELECT src FROM lines UNION SELECT dst FROM links),
ways AS MATERIALIZED (FROM {_EITHER_WAY} UNION SELECT page_id, page_id FROM ids),
labels(page_id, label, moving) AS (
  SELECT page_id, page_id, true FROM ids
  UNION ALL
  SELECT dst, min(label), bool_or(min(label) < min(label) FILTER (src = dst)) OVER ()
  FROM labels JOIN ways ON src = page_id WHERE moving GROUP BY dst)
SELECT page_id, min(label) AS island_id, count(*) OVER (PARTITION BY min(label)) AS island_size
FROM labels GROUP BY page_id"""

CLICK_DEPTH = f"""
WITH RECURSIVE {INTERNAL_LINKS_CTE},
levels(page_id, depth, via_id) USING KEY (page_id) AS (
  (SELECT page_id, 0, CAST(NULL AS BIGINT) FROM page_catalog LEFT JOIN internal ON dst = page_id
   GROUP BY page_id ORDER BY count(dst) DESC, page_id LIMIT 1)
  UNION ALL
  SELECT dst, depth + 1, min(src) FROM levels JOIN internal ON src = page_id
  WHERE dst NOT IN (SELECT page_id FROM recurring.levels) GROUP BY dst, depth)
SELECT page_id, depth, via_id FROM page_catalog LEFT JOIN levels USING (page_id)"""
