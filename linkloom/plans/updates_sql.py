"""DuckDB SQL equivalents of the link and rank update jobs."""

from linkloom.plans.graph_sql import (
    CHANGED_PAIRS_CTE,
    CHANGES_CTE,
    KNOWN_LINKS_CTE,
    place,
)

MERGE_LINK_CHANGES = f"""
WITH {CHANGED_PAIRS_CTE}
SELECT src AS src_id, dst AS dst_id,
       CASE WHEN change_id IS NULL THEN 'kept' WHEN at_start THEN 'updated' ELSE 'inserted' END
         AS status,
       change_id AS last_change_id, changed_at AS last_changed_at
FROM pairs WHERE present"""

TOP_PAGES_BY_WEEK = f"""
WITH RECURSIVE {KNOWN_LINKS_CTE}, {CHANGES_CTE},
dated AS (
  SELECT *, CAST(date_trunc('week', make_timestamp(epoch_us(changed_at))) AS DATE) AS monday
  FROM changes),
weeks AS (SELECT DISTINCT monday AS week_start FROM dated),
facts AS (
  SELECT src_id AS src, dst_id AS dst, change_kind, monday, changed_at, change_id FROM dated
  UNION ALL SELECT src, dst, 'add', NULL, NULL, NULL FROM known),
decided AS (
  SELECT week_start, src, dst, change_kind
  FROM facts JOIN weeks ON monday IS NULL OR monday <= week_start
  QUALIFY row_number() OVER (
    PARTITION BY week_start, src, dst ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1),
links AS MATERIALIZED (
  SELECT week_start, src, dst, 1 / count(*) OVER (PARTITION BY week_start, src) AS share
  FROM decided WHERE change_kind = 'add'),
walk(iteration, week_start, page_id, rank) AS (
  SELECT 0, week_start, page_id, 1 / (SELECT count(*) FROM page_catalog) FROM weeks, page_catalog
  UNION ALL
  SELECT iteration + 1, walk.week_start, dst,
         0.85 * sum(rank * share) + 0.15 / (SELECT count(*) FROM page_catalog)
  FROM walk JOIN links ON src = page_id AND links.week_start = walk.week_start
  WHERE iteration < 25 GROUP BY iteration, walk.week_start, dst)
SELECT week_start, {place(per="week_start")} AS position, page_id, rank
FROM walk WHERE iteration = 25 QUALIFY position <= 10"""
