"""DuckDB SQL equivalents of the search and recommendation jobs."""

from string import ascii_lowercase, ascii_uppercase

from linkloom.plans.graph_sql import (
    SIMPLE_LINKS_CTE,
    TAGS_CTE,
    TAXED_DUMP_CTE,
    TAXED_STORE_CTE,
    place,
)

_LOWERED = f"'{ascii_uppercase}', '{ascii_lowercase}'"

TOP_PAGES_PER_TOPIC = f"""
WITH RECURSIVE {TAXED_STORE_CTE}, {TAGS_CTE}
SELECT topic_id, topic_name, {place(per="topic_id")} AS position, page_id, title, rank,
       rank / sum(rank) OVER (PARTITION BY topic_id) AS topic_share
FROM tags JOIN taxed USING (page_id) JOIN pages USING (page_id) JOIN topics USING (topic_id)
QUALIFY position <= 10"""

TITLE_SEARCH_INDEX = rf"""
WITH RECURSIVE {TAXED_DUMP_CTE},
words AS (
  SELECT DISTINCT page_id, rank, unnest(
    string_split_regex(translate(title, {_LOWERED}), '[\x00-\x2f\x3a-\x60\x7b-\x7f]')) AS word
  FROM taxed JOIN pages USING (page_id))
SELECT word, {place(per="word")} AS position, page_id, rank,
       count(*) OVER (PARTITION BY word) AS n_matches
FROM words WHERE word <> '' QUALIFY position <= 5"""

ANCHOR_TEXT_RANKING = rf"""
WITH RECURSIVE {TAXED_STORE_CTE},
phrases AS (
  SELECT dst, count(*) AS n_links, coalesce(sum(rank * share), 0) AS weight, trim(
    regexp_replace(translate(anchor_text, {_LOWERED}), '[\x00-\x20]+', ' ', 'g'), ' ') AS phrase
  FROM links LEFT JOIN taxed ON page_id = src GROUP BY dst, phrase)
SELECT dst AS page_id, {place("weight", "phrase", per="dst")} AS position, phrase, n_links, weight
FROM phrases WHERE phrase <> '' QUALIFY position <= 3"""

COCITED_PAGES = f"""
WITH {SIMPLE_LINKS_CTE},
sized AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY dst) AS n FROM simple),
related AS (
  SELECT a.dst AS page_id, b.dst AS related_id, count(*) AS n_shared,
         count(*) / (a.n + b.n - count(*)) AS similarity
  FROM sized a JOIN sized b ON a.src = b.src AND a.dst <> b.dst
  GROUP BY a.dst, b.dst, a.n, b.n HAVING count(*) >= 2)
SELECT page_id,
       row_number() OVER (PARTITION BY page_id ORDER BY similarity DESC, related_id) AS position,
       related_id, n_shared, similarity
FROM related QUALIFY position <= 5"""
