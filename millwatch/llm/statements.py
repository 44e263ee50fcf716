"""Reference implementations of selected corpus queries in plain DuckDB SQL."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD = r"'[^\x20\x09-\x0D]+'"

EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_LOWERCASE_TEXT} AS folded FROM documents)
WINDOW same AS (PARTITION BY folded)
"""

NEAR_DEDUP_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD}) AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER onward,
           lead(word, 2) OVER onward, lead(word, 3) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id AS a, other.doc_id AS b
    FROM sized one JOIN sized other USING (shingle)
    GROUP BY a, b, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

QUALITY_RULES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD}) AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
            IF regexp_matches(line, {_WORD})] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
), phrases AS (
    SELECT *,
           word || ' ' || lead(word, 1) OVER onward || ' ' || lead(word, 2) OVER onward AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
), marked AS (
    SELECT doc_id, word,
           max(uses) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) > 1 AS is_repeated
    FROM (SELECT *, count(phrase) OVER (PARTITION BY doc_id, phrase) AS uses FROM phrases)
), counts AS (
    SELECT doc_id, count(word) AS n_words, coalesce(sum(length(word)), 0)::BIGINT AS word_chars,
           count(*) FILTER (is_repeated) AS n_repeat_words,
           count(*) FILTER (word = upper(word) AND word <> lower(word)) AS n_capital_words,
           count(*) FILTER (regexp_matches(word, '[^[:digit:][:punct:]]')) AS n_letter_words
    FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, n_repeat_words,
       n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
           AND word_chars BETWEEN 3 * n_words AND 10 * n_words
           AND 2 * n_capital_words <= n_words AND 10 * n_letter_words >= 7 * n_words AS kept
FROM split JOIN counts USING (doc_id)
"""

LINE_DEDUP_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS bare FROM lines
), judged AS (
    SELECT *, bare <> '' AND count(DISTINCT [source]) OVER (PARTITION BY bare) >= 5 AS is_removed
    FROM trimmed
)
SELECT doc_id,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_removed), '') AS text,
       count(*) FILTER (is_removed) AS n_removed_lines
FROM judged GROUP BY doc_id
"""
