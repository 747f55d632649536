"""DuckDB SQL equivalents of the ranking jobs that read a graph store."""

from linkloom.plans.graph_sql import (
    CATALOG_CTE,
    INTERNAL_LINKS_CTE,
    KNOWN_LINKS_CTE,
    SIMPLE_LINKS_CTE,
    TAGS_CTE,
    TAXED_STORE_CTE,
    place,
    shares,
    steps,
    taxed,
)

_EVEN_ON_SOURCES = "SELECT src, 1 / count(*) OVER () FROM links GROUP BY src"

PAGERANK_IDEAL = f"""
WITH RECURSIVE {KNOWN_LINKS_CTE}, {shares("known")},
{steps("ideal", _EVEN_ON_SOURCES, "sum(rank * share)")}
SELECT * FROM ideal"""

PAGERANK_TAXATION = f"WITH RECURSIVE {TAXED_STORE_CTE} SELECT * FROM taxed"

RANKS_FROM_EDGE_TABLE = f"""
WITH RECURSIVE {TAXED_STORE_CTE}
SELECT page_id, title, rank FROM taxed LEFT JOIN pages USING (page_id)"""

RANKS_TRAFFIC_WEIGHTED = f"""
WITH RECURSIVE {CATALOG_CTE}, {KNOWN_LINKS_CTE},
{shares("known", weight="CAST(greatest(coalesce(follow_count, 0), 0) AS DOUBLE) + 1")}, {taxed()}
SELECT * FROM taxed"""

RANKS_AFTER_CLEANUP = f"""
WITH RECURSIVE pages AS (SELECT page_id FROM page_catalog WHERE redirect_to IS NULL),
leads(page_id, final_id) AS (
  SELECT page_id, page_id FROM pages
  UNION ALL
  SELECT c.page_id, final_id FROM leads JOIN page_catalog c ON c.redirect_to = leads.page_id),
cleaned AS (
  SELECT DISTINCT src_id AS src, final_id AS dst FROM page_links JOIN leads ON page_id = dst_id
  WHERE src_id IN (SELECT * FROM pages) AND src_id <> final_id),
{shares("cleaned")}, {taxed()}
SELECT page_id, (SELECT count(*) FROM links WHERE dst = page_id) AS in_links,
       (SELECT count(*) FROM links WHERE src = page_id) AS out_links, rank
FROM pages LEFT JOIN taxed USING (page_id)"""

TOPIC_BIASED_RANKS = f"""
WITH RECURSIVE {INTERNAL_LINKS_CTE}, {shares("internal")}, {TAGS_CTE},
members AS MATERIALIZED (
  SELECT topic_id, page_id, 1 / count(*) OVER (PARTITION BY topic_id) AS part FROM tags),
walk(iteration, topic_id, page_id, rank) AS (
  SELECT 0, * FROM members
  UNION ALL
  SELECT iteration + 1, topic_id, page_id,
         sum(passed) + sum(part) * (1 - sum(sum(passed)) OVER (PARTITION BY topic_id))
  FROM (
    SELECT iteration, topic_id, dst AS page_id, 0.85 * rank * share AS passed, 0 AS part
    FROM walk JOIN links ON src = page_id
    UNION ALL
    SELECT iteration, topic_id, page_id, 0, part FROM walk JOIN members USING (topic_id, page_id))
  WHERE iteration < 25 GROUP BY iteration, topic_id, page_id)
SELECT topic_id, {place(per="topic_id")} AS position, page_id, rank, part IS NOT NULL AS is_member
FROM walk LEFT JOIN members USING (topic_id, page_id)
WHERE iteration = 25 AND rank > 0 QUALIFY position <= 100"""

HUBS_AND_AUTHORITIES = f"""
WITH RECURSIVE {SIMPLE_LINKS_CTE},
turns AS MATERIALIZED (
  SELECT 0 AS side, src, dst FROM simple UNION ALL SELECT 1, dst, src FROM simple),
halves(half, page_id, score) AS (
  SELECT DISTINCT 0, src, CAST(1 AS DOUBLE) FROM simple
  UNION ALL
  SELECT half + 1, dst, sum(score) / max(sum(score)) OVER ()
  FROM halves JOIN turns ON src = page_id AND side = half % 2 WHERE half < 50 GROUP BY half, dst)
SELECT page_id, coalesce(max(score) FILTER (half = 50), 0) AS hub,
       coalesce(max(score) FILTER (half = 49), 0) AS authority
FROM halves WHERE half >= 49 GROUP BY page_id"""

RANKS_DEAD_ENDS_RESTORED = f"""
WITH RECURSIVE {INTERNAL_LINKS_CTE}, {shares("internal")},
remaining(removals, page_id, size, earlier_size) AS (
  SELECT 0, page_id, count(*) OVER (), count(*) OVER () + 1 FROM page_catalog
  UNION ALL
  SELECT removals + 1, src, count(*) OVER (), size
  FROM remaining JOIN links ON dst = page_id WHERE size < earlier_size
  GROUP BY removals, src, size),
fates AS MATERIALIZED (
  SELECT page_id,
         CASE WHEN bool_and(size < earlier_size) THEN max(removals) + 1 END AS removed_round
  FROM remaining GROUP BY page_id),
kept AS MATERIALIZED (SELECT page_id FROM fates WHERE removed_round IS NULL),
{shares("(SELECT * FROM internal WHERE dst IN (FROM kept))", "inner_links")},
ways AS MATERIALIZED (SELECT * FROM inner_links UNION ALL SELECT page_id, page_id, 0 FROM kept),
{taxed(links="ways", pages="kept")},
flow(page_id, rank) AS (
  SELECT * FROM taxed
  UNION ALL
  SELECT dst, sum(rank * share) FROM flow JOIN links ON src = page_id
  WHERE dst NOT IN (FROM kept) GROUP BY dst)
SELECT page_id, removed_round, coalesce(sum(rank), 0) AS rank
FROM fates LEFT JOIN flow USING (page_id) GROUP BY page_id, removed_round"""
