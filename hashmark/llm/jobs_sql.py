"""DuckDB reference queries for the corpus jobs, or their exact-valued columns, without prefiltering or hashed keys."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all({_LOWER}, {_WORD}) AS words FROM documents
),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 4, 1) + 1)]) AS shingle
    FROM docs WHERE len(words) > 0
),
sizes AS (SELECT row_no, count(*) AS n FROM shingles GROUP BY row_no),
overlap AS (
    SELECT a.row_no AS a, b.row_no AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM overlap JOIN sizes x ON a = x.row_no JOIN sizes y ON b = y.row_no
    WHERE 100 * common >= 80 * (x.n + y.n - common)
),
reach(row_no, reached) AS (
    SELECT row_no, doc_id FROM docs UNION SELECT b, reached FROM reach JOIN links ON row_no = a
)
SELECT doc_id, coalesce(n, 0) AS n_shingles, component_id
FROM docs LEFT JOIN sizes USING (row_no)
JOIN (SELECT row_no, min(reached) AS component_id FROM reach GROUP BY row_no) USING (row_no)
"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC}) AS words FROM documents
),
items AS (SELECT item_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC}) AS words FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 9, 1) + 1)]) AS passage
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT row_no, width, unnest(range(1, len(words) + 1)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) + 1)]) AS passage
    FROM docs, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT row_no, item_id, unnest(range(start, start + width)) AS word FROM runs JOIN windows USING (width, passage)
),
found AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (row_no)
"""

QUALITY_COUNTS = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD})] AS lines
    FROM documents
),
windows AS (
    SELECT row_no, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS passage
    FROM docs
),
twice AS (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1),
repeats AS (
    SELECT row_no, count(DISTINCT word) AS n
    FROM (SELECT row_no, unnest(range(start, start + 3)) AS word FROM twice) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\\x20\\x09-\\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (row_no)
"""
