"""DuckDB SQL equivalents of the dump ingestion, validation and export jobs."""

from linkloom.plans.graph_sql import DUMP_CTE, LINES_CTE, TITLES_CTE

READ_ADJACENCY = f"WITH {LINES_CTE} SELECT src, neighbors FROM lines"

READ_TITLES = f"WITH {TITLES_CTE} SELECT * FROM pages"

ADJACENCY_TO_EDGES = (
    f"WITH {LINES_CTE} SELECT line_pos, link_no, src, dst, out_degree FROM links"
)

AUDIT_LINK_LINES = f"""
WITH {DUMP_CTE}
SELECT line_pos, defect AS finding FROM judged_lines WHERE defect IS NOT NULL
UNION SELECT line_pos, 'extra_colon' FROM lines WHERE len(string_split(line_text, ':')) > 2
UNION SELECT line_pos, 'no_targets' FROM lines WHERE len(neighbors) = 0
UNION (SELECT line_pos, 'repeated_source' FROM lines
       QUALIFY line_pos > min(line_pos) OVER (PARTITION BY src))
UNION SELECT line_pos, 'repeated_target' FROM links GROUP BY line_pos, dst HAVING count(*) > 1
UNION SELECT line_pos, 'self_link' FROM links WHERE src = dst
UNION SELECT line_pos, 'untitled_source' FROM lines WHERE src NOT IN (SELECT page_id FROM pages)
UNION SELECT line_pos, 'untitled_target' FROM links WHERE dst NOT IN (SELECT page_id FROM pages)"""

DUMP_SUMMARY = f"""
WITH {DUMP_CTE},
roles AS (
  SELECT page_id NOT IN (SELECT src FROM links) AS dead_end,
         page_id NOT IN (SELECT dst FROM links) AS orphan
  FROM pages)
SELECT
  (SELECT count(*) FROM pages) AS n_titles,
  (SELECT count(*) FROM link_lines) AS n_lines,
  (SELECT count(*) FROM lines) AS n_valid_lines,
  (SELECT count(DISTINCT src) FROM lines) AS n_sources,
  (SELECT count(*) FROM links) AS n_links,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM links)) AS n_distinct_links,
  (SELECT count(*) FROM links WHERE src = dst) AS n_self_links,
  (SELECT count(*) FROM (
     (SELECT src FROM lines UNION SELECT dst FROM links) EXCEPT SELECT page_id FROM pages)
  ) AS n_untitled_ids,
  (SELECT count(*) FROM roles WHERE dead_end) AS n_dead_ends,
  (SELECT count(*) FROM roles WHERE orphan) AS n_orphans,
  (SELECT count(*) FROM roles WHERE dead_end AND orphan) AS n_isolated"""

EXPORT_DUMP = """
WITH titled AS (
  SELECT page_id, replace(replace(coalesce(title, ''), chr(13), ' '), chr(10), ' ') AS title_line
  FROM page_catalog),
numbered AS (
  SELECT page_id, row_number() OVER (ORDER BY title_line, page_id) AS new_id, title_line
  FROM titled),
written AS (
  SELECT s.page_id, s.new_id || ': ' || string_agg(d.new_id, ' ' ORDER BY d.new_id) AS link_line
  FROM page_links JOIN numbered s ON s.page_id = src_id JOIN numbered d ON d.page_id = dst_id
  GROUP BY s.page_id, s.new_id)
SELECT * FROM numbered LEFT JOIN written USING (page_id)"""
