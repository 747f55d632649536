"""DuckDB reference queries for the ``dump_ranks`` jobs."""

from linkloom.plans.graph_sql import (
    DUMP_CTE,
    IDEAL_RANKS_CTE,
    LINES_CTE,
    TAXED_DUMP_CTE,
    place,
    report_sql,
    taxed,
)

RANKS_TAXATION = f"WITH RECURSIVE {TAXED_DUMP_CTE} SELECT * FROM taxed"

RANKS_IDEAL = f"WITH RECURSIVE {LINES_CTE}, {IDEAL_RANKS_CTE} SELECT * FROM ideal"

RANKS_RESUME_AFTER_STOP = f"""
WITH RECURSIVE {TAXED_DUMP_CTE} SELECT * FROM taxed_steps WHERE iteration IN (10, 25)"""

ITERATION_PROGRESS = f"""
WITH RECURSIVE {LINES_CTE}, {IDEAL_RANKS_CTE}
SELECT iteration, count(rank) AS n_ranked, coalesce(sum(rank), 0) AS total_rank
FROM range(1, 26) every(iteration) LEFT JOIN ideal_steps USING (iteration) GROUP BY iteration"""

COMPARE_VARIANTS = f"""
WITH RECURSIVE {TAXED_DUMP_CTE}, {IDEAL_RANKS_CTE}
SELECT page_id, i.rank AS ideal_rank, t.rank AS taxed_rank, i.position AS ideal_position,
       t.position AS taxed_position, i.position - t.position AS places_gained
FROM (SELECT *, {place()} AS position FROM ideal) i
FULL JOIN (SELECT *, {place()} AS position FROM taxed) t USING (page_id)"""

DAMPING_SWEEP = f"""
WITH RECURSIVE {DUMP_CTE}, {taxed("at_50", beta=0.5)}, {taxed("at_70", beta=0.7)},
{taxed("at_85", beta=0.85)}, {taxed("at_95", beta=0.95)},
swept AS (
  SELECT 50 AS beta_percent, * FROM at_50 UNION ALL SELECT 70, * FROM at_70
  UNION ALL SELECT 85, * FROM at_85 UNION ALL SELECT 95, * FROM at_95),
best AS MATERIALIZED (
  SELECT beta_percent, {place(per="beta_percent")} AS position, page_id, rank
  FROM swept QUALIFY position <= 100)
SELECT best.*, usual.position AS usual_position
FROM best LEFT JOIN best usual ON usual.page_id = best.page_id AND usual.beta_percent = 85"""

KEYWORD_SUBGRAPH_RANKS = f"""
WITH RECURSIVE {DUMP_CTE},
chosen AS (SELECT page_id FROM pages WHERE contains(translate(title, 'HARBO', 'harbo'), 'harbor')),
kept AS MATERIALIZED (
  SELECT src, dst, 1 / count(*) OVER (PARTITION BY line_pos) AS share FROM links
  WHERE src IN (SELECT * FROM chosen) AND dst IN (SELECT * FROM chosen)),
{taxed(links="kept", pages="chosen")}
{report_sql("taxed")}"""
