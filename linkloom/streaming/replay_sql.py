"""DuckDB reference queries for each streaming job's result after all input is processed."""

from linkloom.plans.graph_sql import (
    CATALOG_CTE,
    CHANGED_PAIRS_CTE,
    CHANGES_CTE,
    KNOWN_LINKS_CTE,
    LINES_CTE,
    report_sql,
    shares,
    taxed,
)

STREAM_LINK_LINES = f"""
WITH {LINES_CTE}
SELECT dst AS page_id, count(*) AS n_links, count(DISTINCT line_pos) AS n_lines,
       sum(share) AS link_weight
FROM links GROUP BY dst"""

STREAM_INLINK_COUNTS = f"""
WITH {CHANGED_PAIRS_CTE}
SELECT dst AS page_id, count(*) FILTER (at_start) AS linkers_before,
       count(*) FILTER (present) AS linkers_now,
       count(*) FILTER (present AND NOT at_start) AS gained,
       count(*) FILTER (at_start AND NOT present) AS lost
FROM pairs GROUP BY dst HAVING count(change_id) > 0"""

STREAM_HOURLY_CHANGES = f"""
WITH {CHANGES_CTE}
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (change_kind = 'add') AS n_adds,
       count(*) FILTER (change_kind = 'remove') AS n_removes, count(DISTINCT src_id) AS n_sources,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 600000000) AS n_late
FROM changes GROUP BY hour_start"""

STREAM_LINK_BURSTS = f"""
WITH {CHANGES_CTE}, {KNOWN_LINKS_CTE},
windows AS (
  SELECT dst_id AS page_id, count(DISTINCT src_id) AS n_sources,
         to_timestamp((floor(epoch(changed_at) / 900) - back) * 900) AS window_start
  FROM changes, range(4) quarters(back) WHERE change_kind = 'add' GROUP BY page_id, window_start)
SELECT page_id, window_start, n_sources,
       (SELECT count(DISTINCT src) FROM known WHERE dst = page_id) AS known_linkers
FROM windows WHERE n_sources >= 10 AND n_sources > known_linkers"""

STREAM_REVERTED_LINKS = f"""
WITH {CHANGES_CTE}
SELECT a.change_id AS add_id, r.change_id AS remove_id, src_id, dst_id,
       a.changed_at AS added_at, r.changed_at AS removed_at
FROM changes a JOIN changes r USING (src_id, dst_id)
WHERE a.change_kind = 'add' AND r.change_kind = 'remove'
  AND (r.changed_at, r.change_id) > (a.changed_at, a.change_id)
  AND epoch_us(r.changed_at) - epoch_us(a.changed_at) <= 3600000000
QUALIFY row_number() OVER (PARTITION BY a.change_id ORDER BY r.changed_at, r.change_id) = 1"""

STREAM_TOP_PAGES = f"""
WITH RECURSIVE {CATALOG_CTE}, {CHANGED_PAIRS_CTE},
{shares("(SELECT src, dst FROM pairs WHERE present)")}, {taxed()}
{report_sql("taxed")} WHERE position <= 10"""
