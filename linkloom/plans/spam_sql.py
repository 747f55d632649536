"""DuckDB SQL equivalents of the link spam detection jobs."""

from linkloom.plans.graph_sql import (
    INTERNAL_LINKS_CTE,
    SIMPLE_LINKS_CTE,
    TAXED_STORE_CTE,
    VERDICTS_CTE,
    shares,
    taxed,
)


def _seeded_ranks_sql(links: str, verdict: str) -> str:
    """Build a query for PageRank over ``links`` and the portion seeded by ``verdict`` pages."""
    return f"""
WITH RECURSIVE {INTERNAL_LINKS_CTE}, {shares(links)}, {VERDICTS_CTE},
starts AS MATERIALIZED (
  SELECT page_id, 1 / count(*) OVER () AS even,
         CASE WHEN verdict = '{verdict}' THEN even ELSE 0 END AS own
  FROM page_catalog LEFT JOIN verdicts USING (page_id)),
ways AS MATERIALIZED (
  SELECT src, dst, share, CAST(0 AS DOUBLE) AS even, CAST(0 AS DOUBLE) AS own FROM links
  UNION ALL SELECT page_id, page_id, 0, even, own FROM starts),
walk(iteration, page_id, rank, trust) AS (
  SELECT 0, * FROM starts
  UNION ALL
  SELECT iteration + 1, dst, sum(0.85 * rank * share + 0.15 * even),
         sum(0.85 * trust * share + 0.15 * own)
  FROM walk JOIN ways ON src = page_id WHERE iteration < 25 GROUP BY iteration, dst)
SELECT page_id, rank, trust, trust / rank AS trusted_share FROM walk WHERE iteration = 25"""


TRUST_RANKS = _seeded_ranks_sql("internal", "good")

DISTRUST_RANKS = f"""
SELECT page_id, rank AS reverse_rank, trust AS distrust, trusted_share AS distrusted_share
FROM ({_seeded_ranks_sql("(SELECT dst AS src, src AS dst FROM internal)", "spam")})"""

SPAM_REMOVAL_EFFECT = f"""
WITH RECURSIVE {TAXED_STORE_CTE}, {VERDICTS_CTE},
spam AS (SELECT page_id FROM verdicts WHERE verdict = 'spam'),
clean AS (SELECT * FROM known WHERE src NOT IN (FROM spam) AND dst NOT IN (FROM spam)),
{shares("clean", "clean_links")}, {taxed("cut", "clean_links")}
SELECT page_id, page_id IN (FROM spam) AS is_spam, taxed.rank AS rank_before,
       cut.rank AS rank_after, cut.rank / taxed.rank AS ratio
FROM taxed LEFT JOIN cut USING (page_id)"""

LINK_EXCHANGE_SIGNALS = f"""
WITH {INTERNAL_LINKS_CTE},
simple AS (SELECT DISTINCT * FROM internal WHERE src <> dst),
neighbors AS MATERIALIZED (
  SELECT a, b, count(*) AS ways, max(outward) AS outward
  FROM (SELECT src AS a, dst AS b, 1 AS outward FROM simple
        UNION ALL SELECT dst, src, 0 FROM simple)
  GROUP BY a, b),
counts AS MATERIALIZED (
  SELECT a AS page_id, count(*) AS n, count(*) FILTER (ways = 2) AS mutual, sum(outward) AS targets
  FROM neighbors GROUP BY a),
upward AS MATERIALIZED (
  SELECT a, b FROM neighbors JOIN counts x ON x.page_id = a JOIN counts y ON y.page_id = b
  WHERE (x.n, a) < (y.n, b)),
corners AS (
  SELECT unnest([p.a, p.b, q.b]) AS page_id
  FROM upward p JOIN upward q ON q.a = p.a SEMI JOIN upward r ON r.a = p.b AND r.b = q.b),
triangles AS (SELECT page_id, count(*) AS t FROM corners GROUP BY page_id)
SELECT page_id, coalesce(n, 0) AS n_neighbors, coalesce(mutual, 0) AS n_mutual,
       coalesce(t, 0) AS n_triangles, mutual / nullif(targets, 0) AS reciprocity,
       n_triangles / nullif(n * (n - 1) / 2, 0) AS clustering
FROM page_catalog LEFT JOIN counts USING (page_id) LEFT JOIN triangles USING (page_id)"""

LINK_FARM_PAIRS = f"""
WITH {SIMPLE_LINKS_CTE},
sized AS MATERIALIZED (
  SELECT *, count(*) OVER (PARTITION BY src) AS n FROM simple QUALIFY n >= 10)
SELECT a.src AS page_a, b.src AS page_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM sized a JOIN sized b ON a.dst = b.dst AND a.src < b.src
GROUP BY a.src, b.src, a.n, b.n HAVING 5 * count(*) >= 4 * (a.n + b.n - count(*))"""
