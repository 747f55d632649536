"""DuckDB reference queries for the ``explain`` jobs."""

from linkloom.plans.graph_sql import (
    IDEAL_RANKS_CTE,
    TAGS_CTE,
    TAXED_DUMP_CTE,
    TAXED_STORE_CTE,
    place,
    round_sql,
)

RANK_MASS_BALANCE = f"""
WITH RECURSIVE {TAXED_DUMP_CTE},
linking AS (SELECT src AS page_id, count(DISTINCT line_pos) AS n FROM links GROUP BY src),
earlier AS (
  SELECT iteration + 1 AS iteration, sum(rank) AS held, sum(rank) FILTER (n IS NULL) AS stuck,
         sum(rank * (n - 1)) AS repeated, sum(rank * n) AS passed
  FROM taxed_steps LEFT JOIN linking USING (page_id) GROUP BY 1),
later AS (SELECT iteration, count(*) AS receivers, sum(rank) AS held FROM taxed_steps GROUP BY 1)
SELECT iteration, coalesce(earlier.held, 0) AS total_before, coalesce(stuck, 0) AS dead_end_loss,
       coalesce(repeated, 0) AS repeat_gain, coalesce(0.15 * passed, 0) AS tax,
       coalesce(receivers * 0.15 / (SELECT count(*) FROM pages), 0) AS teleport,
       coalesce(later.held, 0) AS total_after
FROM range(1, 26) every(iteration)
LEFT JOIN earlier USING (iteration) LEFT JOIN later USING (iteration)"""

RANK_DROPOUTS = f"""
WITH RECURSIVE {TAXED_DUMP_CTE},
falls AS (
  SELECT page_id, min(iteration) + 1 AS dropped_at, arg_min(rank, iteration) AS last_rank
  FROM taxed_steps now
  WHERE NOT EXISTS (
    SELECT 1 FROM taxed_steps next
    WHERE next.page_id = now.page_id AND next.iteration = now.iteration + 1)
  GROUP BY page_id)
SELECT page_id, title, dropped_at, last_rank,
       (SELECT count(*) FROM links WHERE dst = page_id) AS in_links
FROM pages JOIN falls USING (page_id) WHERE page_id NOT IN (SELECT page_id FROM taxed)"""

RANK_CONVERGENCE = f"""
WITH RECURSIVE {TAXED_DUMP_CTE}, {IDEAL_RANKS_CTE},
ranks AS MATERIALIZED (
  SELECT 'ideal' AS variant, * FROM ideal_steps UNION ALL SELECT 'taxation', * FROM taxed_steps),
moves AS (
  SELECT variant, iteration, abs(coalesce(rank, 0) - coalesce(old, 0)) AS change,
         rank IS NULL AS dropped
  FROM ranks
  FULL JOIN (SELECT variant, iteration + 1 AS iteration, page_id, rank AS old FROM ranks)
  USING (variant, iteration, page_id))
SELECT variant, iteration,
       CASE WHEN sum(change) >= 1e-9 THEN sum(change) ELSE 0 END AS total_change,
       CASE WHEN max(change) >= 1e-9 THEN max(change) ELSE 0 END AS max_change,
       count(*) FILTER (dropped) AS n_dropped
FROM (SELECT unnest(['ideal', 'taxation']) AS variant, range AS iteration FROM range(1, 26))
LEFT JOIN moves USING (variant, iteration) GROUP BY variant, iteration"""

RANK_CONTRIBUTORS = f"""
WITH RECURSIVE {TAXED_DUMP_CTE},
amounts AS (
  SELECT dst, src, sum(rank * share) AS amount
  FROM taxed_steps JOIN links ON src = page_id WHERE iteration = 24 GROUP BY dst, src)
SELECT dst AS page_id, {place("amount", "src", per="dst")} AS position, src AS src_id, amount,
       amount / sum(amount) OVER (PARTITION BY dst) AS share
FROM amounts QUALIFY position <= 3"""

RANK_CONCENTRATION = f"""
WITH RECURSIVE {TAXED_DUMP_CTE},
placed AS (SELECT rank, row_number() OVER (ORDER BY rank) AS i, count(*) OVER () AS n FROM taxed)
SELECT count(*) AS n_ranked, sum(rank) AS total_rank,
       sum(rank) FILTER (i > n - ceil(n / 100)) / sum(rank) AS top_1_share,
       sum(rank) FILTER (i > n - ceil(n / 10)) / sum(rank) AS top_10_share,
       round(sum((2 * i - n - 1) * rank) / (count(*) * sum(rank)), 9) AS gini
FROM placed"""

RANK_VS_POPULARITY = f"""
WITH RECURSIVE {TAXED_STORE_CTE},
ranked AS (
  SELECT page_id, {round_sql("rank")} AS x, view_count FROM taxed JOIN pages USING (page_id)),
points AS (
  SELECT 'in_links' AS measure, x, count(*) AS y
  FROM ranked JOIN links ON dst = page_id GROUP BY page_id, x
  UNION ALL
  SELECT 'views', x, view_count FROM ranked WHERE view_count >= 0),
places AS (
  SELECT measure,
         rank() OVER (PARTITION BY measure ORDER BY x)
           + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS px,
         rank() OVER (PARTITION BY measure ORDER BY y)
           + (count(*) OVER (PARTITION BY measure, y) - 1) / 2 AS py
  FROM points)
SELECT measure, count(px) AS n_pages,
       CASE WHEN min(px) < max(px) AND min(py) < max(py) THEN round(corr(px, py), 9) END
         AS correlation
FROM (VALUES ('in_links'), ('views')) every(measure) LEFT JOIN places USING (measure)
GROUP BY measure"""

TOPIC_RANK_FLOW = f"""
WITH RECURSIVE {TAXED_STORE_CTE}, {TAGS_CTE},
parts AS MATERIALIZED (SELECT *, 1 / count(*) OVER (PARTITION BY page_id) AS part FROM tags),
flows AS (
  SELECT s.topic_id AS src_topic_id, d.topic_id AS dst_topic_id,
         sum(rank * share * coalesce(s.part, 1) * coalesce(d.part, 1)) AS flow
  FROM links JOIN taxed ON taxed.page_id = src
  LEFT JOIN parts s ON s.page_id = src LEFT JOIN parts d ON d.page_id = dst
  GROUP BY ALL)
SELECT *, flow / sum(flow) OVER (PARTITION BY src_topic_id) AS share FROM flows"""
