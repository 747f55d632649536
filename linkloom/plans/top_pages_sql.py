"""DuckDB SQL equivalents of the ranking report jobs."""

from linkloom.plans.graph_sql import (
    DUMP_CTE,
    IDEAL_RANKS_CTE,
    TAXED_DUMP_CTE,
    place,
    report_sql,
)

TOP_PAGES_TAXATION = (
    f"WITH RECURSIVE {TAXED_DUMP_CTE} {report_sql('taxed')} WHERE position <= 10"
)

TOP_PAGES_IDEAL = f"WITH RECURSIVE {DUMP_CTE}, {IDEAL_RANKS_CTE} {report_sql('ideal')} WHERE position <= 10"

TOP_PAGES_BOTH = f"""
WITH RECURSIVE {TAXED_DUMP_CTE}, {IDEAL_RANKS_CTE}
SELECT 'ideal' AS variant, * FROM ({report_sql("ideal")}) WHERE position <= 10
UNION ALL
SELECT 'taxation', * FROM ({report_sql("taxed")}) WHERE position <= 10"""

TOP_PAGES_BY_ITERATION = f"""
WITH RECURSIVE {TAXED_DUMP_CTE}
SELECT iteration, position, page_id, title, rank
FROM (SELECT *, {place(per="iteration")} AS position FROM taxed_steps) JOIN pages USING (page_id)
WHERE iteration > 0 AND position <= 10"""

FULL_RANKING_REPORT = f"WITH RECURSIVE {TAXED_DUMP_CTE} {report_sql('taxed')}"
