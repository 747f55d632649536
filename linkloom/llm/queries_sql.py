"""Reference implementations of the deduplication jobs in DuckDB SQL."""

EXACT_COPIES = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

REPEATED_LINE_REPORT = r"""
WITH lines AS (
    SELECT doc_id, line, place,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM documents, unnest(string_split(coalesce(text, ''), chr(10))) WITH ORDINALITY l(line, place)
), repeated AS (
    SELECT key, max(doc_id) AS keeper FROM lines WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT *, coalesce(doc_id <> keeper, false) AS dropped FROM lines LEFT JOIN repeated USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

REPEATED_PASSAGE_REPORT = r"""
WITH words AS (
    SELECT doc_id, word, place
    FROM documents,
         unnest(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) WITH ORDINALITY w(word, place)
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS n
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), starts AS (
    SELECT *, n = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""
