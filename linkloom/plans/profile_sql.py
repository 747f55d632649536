"""DuckDB SQL equivalents of the graph profiling jobs."""

from linkloom.plans.graph_sql import DUMP_CTE, KNOWN_LINKS_CTE

RESOLVE_REDIRECTS = """
WITH RECURSIVE ended(page_id, status, final_id, hops) AS (
  SELECT * FROM (
    SELECT page_id, 'ok', page_id, 0 FROM page_catalog WHERE redirect_to IS NULL
    UNION
    SELECT redirect_to, 'broken', NULL, NULL FROM page_catalog
    WHERE redirect_to NOT IN (SELECT page_id FROM page_catalog))
  UNION ALL
  SELECT c.page_id, status, final_id, hops + 1
  FROM ended JOIN page_catalog c ON c.redirect_to = ended.page_id)
SELECT page_id, coalesce(status, 'loop') AS status, final_id, hops
FROM page_catalog LEFT JOIN ended USING (page_id) WHERE redirect_to IS NOT NULL"""

MISSING_PAGES = f"""
WITH {KNOWN_LINKS_CTE},
dangling AS (SELECT * FROM known WHERE dst NOT IN (SELECT page_id FROM page_catalog)),
anchors AS (
  SELECT dst, anchor_text AS common_anchor FROM dangling WHERE anchor_text <> ''
  GROUP BY dst, anchor_text
  QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, anchor_text) = 1)
SELECT dst AS page_id, count(*) AS n_links, count(DISTINCT src) AS n_sources, common_anchor
FROM dangling LEFT JOIN anchors USING (dst) GROUP BY dst, common_anchor"""

PAGE_DEGREES = f"""
WITH {KNOWN_LINKS_CTE},
ids AS (SELECT page_id FROM page_catalog UNION SELECT src FROM known UNION SELECT dst FROM known),
incoming AS (SELECT dst AS page_id, count(*) AS n, count(DISTINCT src) AS m FROM known GROUP BY 1),
outgoing AS (SELECT src AS page_id, count(*) AS n, count(DISTINCT dst) AS m FROM known GROUP BY 1)
SELECT page_id, page_id IN (SELECT page_id FROM page_catalog) AS in_catalog,
       coalesce(incoming.n, 0) AS in_links, coalesce(outgoing.n, 0) AS out_links,
       coalesce(incoming.m, 0) AS in_pages, coalesce(outgoing.m, 0) AS out_pages,
       CASE WHEN in_links + out_links = 0 THEN 'isolated' WHEN out_links = 0 THEN 'dead_end'
            WHEN in_links = 0 THEN 'orphan' ELSE 'linked' END AS role
FROM ids LEFT JOIN incoming USING (page_id) LEFT JOIN outgoing USING (page_id)"""

DEGREE_DISTRIBUTION = f"""
WITH {DUMP_CTE},
ids AS (SELECT page_id FROM pages UNION SELECT src FROM lines UNION SELECT dst FROM links),
degrees AS (
  SELECT 'in' AS direction, count(dst) AS degree
  FROM ids LEFT JOIN links ON dst = page_id GROUP BY page_id
  UNION ALL
  SELECT 'out', count(src) FROM ids LEFT JOIN links ON src = page_id GROUP BY page_id)
SELECT direction, degree, count(*) AS n_pages,
       sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
         / (SELECT count(*) FROM ids) AS share_at_least
FROM degrees GROUP BY direction, degree"""
