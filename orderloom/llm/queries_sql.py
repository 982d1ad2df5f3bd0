"""DuckDB reference SQL for the SQL-expressible results of `queries`. Assumes unique doc ids."""

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _split_words_cte(text_expr: str) -> str:
    return f"split AS (SELECT doc_id, text, {_WORDS_SQL.format(text_expr)} AS words FROM documents)"


def _windows(length: int, last_start: str) -> str:
    return f"""windows AS (
        SELECT doc_id, unnest(range(1, {last_start} + 1)) AS start,
               unnest([array_to_string(words[i : i + {length - 1}], ' ')
                       FOR i IN range(1, {last_start} + 1)]) AS part
        FROM split)"""


DEDUPLICATED_PASSAGES = f"""
WITH {_split_words_cte("text")}, {_windows(20, "len(words) - 19")},
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place
    FROM (FROM windows QUALIFY row_number() OVER (PARTITION BY part ORDER BY doc_id, start) > 1)),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS kept
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)"""

TEXT_COUNTS = f"""
WITH {_split_words_cte("text")}, {_windows(3, "len(words) - 2")},
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place
          FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, part) > 1))
    GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(coalesce(text, ''), chr(10))
               IF len({_WORDS_SQL.format("line")}) > 0] AS lines
    FROM split)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE {_split_words_cte(_LOWERCASE_TEXT_SQL)}, {_windows(4, "greatest(len(words) - 3, sign(len(words)))")},
shingles AS (SELECT DISTINCT doc_id, part FROM windows),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (part) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)),
reached(doc_id, found) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON found = one)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(found) AS component_id, doc_id = min(found) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, n"""
