"""Reference implementations of the exact queries, in plain DuckDB SQL.

The statements favour clarity over performance. The tests compare each query with its reference.
"""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

_LINES_SQL = f"""
SELECT
    *,
    regexp_extract_all(line, {_WORD_PATTERN_SQL}) AS words,
    len(words) AS n_words,
    lower(array_to_string(words, ' ')) AS normalised
FROM (
    SELECT
        doc_id, source, md5(text) AS content,
        unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS number
    FROM documents
)
"""


def _build_ngrams_sql(length: int) -> str:
    """Build SQL for the n-gram (`run`) of up to `length` words at each `start` in `split.words`."""
    return f"""
    SELECT doc_id, start, list(word) OVER (
        PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND {length - 1} FOLLOWING
    ) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM split)
    """


LINE_DEDUP_SQL = f"""
WITH lines AS ({_LINES_SQL}),
widespread AS (
    SELECT normalised FROM lines WHERE n_words > 0
    GROUP BY normalised HAVING count(DISTINCT [source]) >= 10
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text,
        count(*) FILTER (goes) AS n_lines,
        sum(n_words) FILTER (goes) AS n_words
    FROM (SELECT *, n_words > 0 AND normalised IN (FROM widespread) AS goes FROM lines)
    GROUP BY doc_id
)
SELECT
    doc_id, cleaned.text,
    coalesce(n_lines, 0) AS n_lines_removed, coalesce(n_words, 0)::BIGINT AS n_words_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

QUALITY_RULES_SQL = f"""
WITH lines AS (SELECT * FROM ({_LINES_SQL}) WHERE n_words > 0),
split AS (SELECT *, regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL}) AS words FROM documents),
repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (
        SELECT doc_id, start FROM ({_build_ngrams_sql(5)})
        QUALIFY len(run) = 5 AND count(*) OVER (PARTITION BY doc_id, run) > 1
    ), range(5) AS steps(step)
    GROUP BY doc_id
),
hosts AS (SELECT [source] AS host, count(DISTINCT [text]) AS texts FROM documents GROUP BY source),
stock AS (
    SELECT host, normalised FROM lines JOIN hosts ON host = [source]
    GROUP BY host, normalised, texts
    HAVING count(DISTINCT content) > greatest(4, least(1000, texts * 0.005))
),
by_line AS (
    SELECT
        doc_id,
        count(*) - count(DISTINCT line) AS repeated,
        count(host) AS removed,
        sum(n_words) FILTER (host IS NOT NULL) AS removed_words
    FROM lines LEFT JOIN stock ON host = [source] AND lines.normalised = stock.normalised
    GROUP BY doc_id
),
measured AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        coalesce(length(array_to_string(words, '')), 0) AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        coalesce(repeated, 0) AS n_dup_lines,
        coalesce(repeats.n, 0) AS n_repeat_words,
        coalesce(removed, 0) AS n_lines_removed,
        coalesce(removed_words, 0)::BIGINT AS n_words_removed,
        n_words - n_words_removed AS rest,
        n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
        rest < n_words AND (rest < 10 OR 100 * rest < 20 * n_words) AS depleted
    FROM split LEFT JOIN repeats USING (doc_id) LEFT JOIN by_line USING (doc_id)
)
SELECT
    doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    NOT base_failed AND NOT depleted AS kept, depleted, n_lines_removed, n_words_removed
FROM measured
"""

_ALPHANUMERIC_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION_SQL = f"""
WITH split AS (SELECT doc_id, {_ALPHANUMERIC_WORDS_SQL} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS_SQL} AS words, least(len(words), 10) AS size FROM benchmark
),
windows AS (
    SELECT item_id, size, array_to_string(words[start:start + size - 1], ' ') AS passage
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(start)
    WHERE size > 0
),
passages AS (
    SELECT doc_id, start, array_to_string(run[:size], ' ') AS passage
    FROM ({_build_ngrams_sql(10)}), (SELECT DISTINCT size FROM windows)
),
hits AS (
    SELECT
        doc_id,
        count(DISTINCT start + step) AS n_hit,
        list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM passages JOIN windows USING (passage), unnest(range(size)) AS steps(step)
    GROUP BY doc_id
)
SELECT
    doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM ({_build_ngrams_sql(5)}) WHERE len(run) = 5 OR start = 1
),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS MATERIALIZED (
    SELECT one.doc_id AS origin, other.doc_id AS target
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY origin, target, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, target FROM reached JOIN links ON other = origin
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, size
"""
