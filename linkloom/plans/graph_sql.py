"""Common table expressions (CTEs) and SQL builders shared by the DuckDB reference queries."""

from __future__ import annotations

LINES_CTE = r"""
split_lines AS MATERIALIZED (
  SELECT line_pos, line_text, contains(line_text, ':') AS has_colon,
         regexp_extract_all(split_part(line_text, ':', 1), '[^\x00-\x20]+') AS head,
         regexp_extract_all(split_part(line_text, ':', 2), '[^\x00-\x20]+') AS tail
  FROM link_lines),
judged_lines AS MATERIALIZED (
  SELECT *, CASE
      WHEN NOT has_colon AND len(head) = 0 THEN 'blank'
      WHEN NOT has_colon THEN 'no_colon'
      WHEN len(head) <> 1 OR NOT regexp_full_match(head[1], '[0-9]{1,18}') THEN 'bad_source'
      WHEN len([t FOR t IN tail IF NOT regexp_full_match(t, '[0-9]{1,18}')]) > 0 THEN 'bad_target'
    END AS defect
  FROM split_lines),
lines AS MATERIALIZED (
  SELECT line_pos, line_text, TRY_CAST(head[1] AS BIGINT) AS src,
         TRY_CAST(tail AS BIGINT[]) AS neighbors
  FROM judged_lines WHERE defect IS NULL),
links AS MATERIALIZED (
  SELECT line_pos, generate_subscripts(neighbors, 1) AS link_no, src, unnest(neighbors) AS dst,
         len(neighbors) AS out_degree, 1 / len(neighbors) AS share
  FROM lines)"""

TITLES_CTE = """
pages AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY line_pos) AS page_id, title FROM title_lines)"""

DUMP_CTE = f"{LINES_CTE}, {TITLES_CTE}"

CATALOG_CTE = "pages AS (SELECT * FROM page_catalog)"

KNOWN_LINKS_CTE = """
known AS MATERIALIZED (
  SELECT src_id AS src, dst_id AS dst, anchor_text, follow_count
  FROM page_links WHERE src_id IS NOT NULL AND dst_id IS NOT NULL)"""

INTERNAL_LINKS_CTE = """
internal AS MATERIALIZED (
  SELECT src_id AS src, dst_id AS dst FROM page_links
  WHERE src_id IN (SELECT page_id FROM page_catalog)
    AND dst_id IN (SELECT page_id FROM page_catalog))"""

SIMPLE_LINKS_CTE = """
simple AS MATERIALIZED (
  SELECT DISTINCT src_id AS src, dst_id AS dst FROM page_links WHERE src_id <> dst_id)"""

VERDICTS_CTE = """
verdicts AS (
  SELECT page_id, verdict FROM page_reviews WHERE verdict IN ('good', 'spam')
  QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY reviewed_at DESC, review_id DESC) = 1)"""

TAGS_CTE = """
tags AS MATERIALIZED (
  SELECT DISTINCT page_id, topic_id
  FROM page_topics JOIN topics USING (topic_id) JOIN page_catalog USING (page_id))"""

CHANGES_CTE = """
changes AS MATERIALIZED (
  SELECT DISTINCT * FROM link_changes
  WHERE src_id IS NOT NULL AND dst_id IS NOT NULL AND changed_at IS NOT NULL
    AND change_kind IN ('add', 'remove'))"""

CHANGED_PAIRS_CTE = f"""{KNOWN_LINKS_CTE}, {CHANGES_CTE},
last_changes AS (
  SELECT src_id AS src, dst_id AS dst, change_id, change_kind, changed_at FROM changes
  QUALIFY row_number() OVER (
    PARTITION BY src_id, dst_id ORDER BY changed_at DESC, change_id DESC) = 1),
pairs AS MATERIALIZED (
  SELECT src, dst, change_id, changed_at, first IS NOT NULL AS at_start,
         coalesce(change_kind = 'add', true) AS present
  FROM (SELECT DISTINCT src, dst, 1 AS first FROM known) FULL JOIN last_changes USING (src, dst))"""


def round_sql(value: str) -> str:
    """Return SQL that rounds ``value`` to nine significant digits."""
    return f"CAST(printf('%.8e', {value}) AS DOUBLE)"


def place(value: str = "rank", tie_break: str = "page_id", per: str = "") -> str:
    """Return a row number by rounded ``value`` descending, optionally partitioned by ``per``."""
    partition = f"PARTITION BY {per}" if per else ""
    return (
        f"row_number() OVER ({partition} ORDER BY {round_sql(value)} DESC, {tie_break})"
    )


def shares(source: str, name: str = "links", weight: str = "1") -> str:
    """Build the CTE ``name``: the links in ``source`` with ``weight`` normalised per ``src``."""
    return f"""
{name} AS MATERIALIZED (
  SELECT *, ({weight}) / sum({weight}) OVER (PARTITION BY src) AS share FROM {source})"""


def steps(name: str, initial_query: str, update_expr: str, links: str = "links") -> str:
    """Build the CTEs ``name_steps`` (ranks for iterations 0 to 25) and ``name`` (final ranks)."""
    return f"""
{name}_steps(iteration, page_id, rank) AS (
  SELECT 0, * FROM ({initial_query})
  UNION ALL
  SELECT iteration + 1, dst, {update_expr}
  FROM {name}_steps JOIN {links} ON src = page_id WHERE iteration < 25 GROUP BY iteration, dst),
{name} AS MATERIALIZED (SELECT page_id, rank FROM {name}_steps WHERE iteration = 25)"""


def taxed(
    name: str = "taxed", links: str = "links", pages: str = "pages", beta: float = 0.85
) -> str:
    """Build the CTEs for damped PageRank, starting from a uniform distribution over ``pages``."""
    n_pages = f"(SELECT count(*) FROM {pages})"
    damping = f"CAST({beta} AS DOUBLE)"
    initial_query = f"SELECT page_id, 1 / {n_pages} FROM {pages}"
    return steps(
        name,
        initial_query,
        f"{damping} * sum(rank * share) + (1 - {damping}) / {n_pages}",
        links,
    )


IDEAL_RANKS_CTE = steps(
    "ideal",
    "SELECT src, count(*) / (SELECT count(*) FROM lines) FROM lines GROUP BY src",
    "sum(rank * share)",
)

TAXED_DUMP_CTE = f"{DUMP_CTE}, {taxed()}"

TAXED_STORE_CTE = f"{CATALOG_CTE}, {KNOWN_LINKS_CTE}, {shares('known')}, {taxed()}"


def report_sql(ranks: str) -> str:
    """Return a query for the titled pages in ``ranks``, with positions computed over all its pages."""
    return f"""
SELECT position, page_id, title, rank
FROM (SELECT *, {place()} AS position FROM {ranks}) JOIN pages USING (page_id)"""
