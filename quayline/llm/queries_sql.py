"""DuckDB reference SQL for two corpus queries, enumerating every window and shared shingle by brute force."""

_WORDS_SQL = r"regexp_extract_all({}, '[^ \t-\r]+')"

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("coalesce(text, '')")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, word, string_agg(word, ' ') OVER following AS content, count(*) OVER following AS size
    FROM words WINDOW following AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT *, size = 20 AND row_number() OVER (PARTITION BY content ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
kept AS (
    FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT doc_id, n_words, n_words - count(word) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place), '')) AS kept_sha256
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN kept USING (doc_id) GROUP BY doc_id, n_words"""

_LOWER_CASE_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL.format(_LOWER_CASE_SQL)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i : i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 75 * (a.n + b.n - count(*))),
reached(doc_id, origin) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT other, origin FROM reached JOIN links USING (doc_id)),
counted AS (SELECT doc_id, count(*) AS others FROM links WHERE doc_id <> other GROUP BY doc_id)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id, coalesce(others, 0) AS n_links
FROM sizes JOIN reached USING (doc_id) LEFT JOIN counted USING (doc_id) GROUP BY ALL"""
