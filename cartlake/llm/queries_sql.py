"""Exact DuckDB equivalents of the ``cartlake.llm.queries`` reports that can be expressed in SQL."""

import string

_NORMALIZED_WORDS = rf"""
regexp_extract_all(translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
                   '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
     items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS} AS words FROM benchmark),
     windows AS (
         SELECT item_id, least(len(words), 13) AS size,
                unnest([words[i + 1:i + 13] FOR i IN range(greatest(len(words) - 12, 1))]) AS passage
         FROM items WHERE len(words) > 0
     ),
     ahead AS (
         SELECT doc_id, start,
                list(word) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
         FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
     ),
     runs AS (SELECT doc_id, start, size, words[:size] AS passage FROM ahead, (SELECT DISTINCT size FROM windows)),
     hits AS (
         SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (passage, size)
     )
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

DEDUPLICATED_PASSAGES = r"""
WITH words AS (
         SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS total
         FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
     ),
     windows AS (
         SELECT *, string_agg(word, ' ') OVER (
             PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
         ) AS passage
         FROM words
     ),
     starts AS (
         SELECT *, place + 49 <= total AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS seen FROM windows
     ),
     judged AS (
         SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM starts
     )
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
