"""DuckDB reference queries for the ``first_step`` jobs."""

from linkloom.plans.graph_sql import (
    DUMP_CTE,
    IDEAL_RANKS_CTE,
    LINES_CTE,
    TAXED_DUMP_CTE,
    place,
    report_sql,
)

_STAGES = f"""{DUMP_CTE},
joined AS (
  SELECT src, dst, out_degree, 1 / (SELECT count(*) FROM pages) AS rank
  FROM links JOIN pages ON src = page_id),
carried AS (SELECT dst, rank / out_degree AS contribution FROM joined),
received AS (SELECT dst AS page_id, sum(contribution) AS rank FROM carried GROUP BY dst),
taxed AS (
  SELECT page_id, 0.85 * rank + 0.15 / (SELECT count(*) FROM pages) AS rank FROM received)"""

COUNT_LINK_PAGES = f"WITH {LINES_CTE} SELECT count(*) AS n_pages FROM lines"

COUNT_TITLED_PAGES = "SELECT count(*) AS n_pages FROM title_lines"

INITIAL_RANKS = f"""
WITH RECURSIVE {TAXED_DUMP_CTE}, {IDEAL_RANKS_CTE}
SELECT 'ideal' AS variant, page_id, rank FROM ideal_steps WHERE iteration = 0
UNION ALL
SELECT 'taxation', page_id, rank FROM taxed_steps WHERE iteration = 0"""

JOIN_LINKS_RANKS = f"WITH {_STAGES} SELECT * FROM joined"

RANK_CONTRIBUTIONS = f"WITH {_STAGES} SELECT * FROM carried"

SUM_CONTRIBUTIONS = f"WITH {_STAGES} SELECT * FROM received"

APPLY_TAXATION = f"WITH {_STAGES} SELECT * FROM taxed"

TOP_K = (
    f"WITH {_STAGES} SELECT {place()} AS position, * FROM taxed QUALIFY position <= 10"
)

ATTACH_TITLES = f"WITH {_STAGES} {report_sql('taxed')} WHERE position <= 10"

WRITE_REPORT = f"""
SELECT row_number() OVER (ORDER BY position) AS line_no, title, rank FROM ({ATTACH_TITLES})"""
