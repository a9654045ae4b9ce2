"""DuckDB versions of the SQL-expressible :mod:`lakeferry.llm.queries`, for small corpora."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_PLAIN_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"

BENCHMARK_OVERLAP_SQL = f"""
WITH items AS (SELECT item_id::VARCHAR AS item, {_PLAIN_WORDS} AS words FROM benchmark),
windows AS (
    SELECT DISTINCT item, width,
           unnest([array_to_string(words[n + 1 : n + width], ' ')
                   FOR n IN range(len(words) - width + 1)]) AS passage
    FROM (SELECT *, least(len(words), 10) AS width FROM items) WHERE width > 0
),
texts AS (SELECT doc_id, {_PLAIN_WORDS} AS words FROM documents),
passages AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS place,
           unnest([array_to_string(words[n + 1 : n + width], ' ')
                   FOR n IN range(len(words) - width + 1)]) AS passage
    FROM texts JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words)
),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM passages JOIN windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n + 1 : n + 4], ' ')
                                    FOR n IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents) WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS one FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, n_shingles, min(one) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
