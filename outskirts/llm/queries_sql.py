"""DuckDB reference implementations of the predefined corpus queries, where they can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

_LOWER_CASE = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

QUALITY_VERDICTS = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS body, {_WORDS.format("text")} AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT row_id, start
    FROM (SELECT row_id, unnest([(i, words[i:i + 2]) FOR i IN range(1, len(words) - 1)]) AS phrase FROM split),
        LATERAL (SELECT phrase[1] AS start)
    QUALIFY count(*) OVER (PARTITION BY row_id, phrase[2]) > 1
), covered AS (
    SELECT row_id, count(DISTINCT start + shift) AS n FROM repeated, range(3) shifts(shift) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
    NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 4 * n_symbols <= n_words
        AND 2 * len(regexp_extract_all(body, '[A-Z]')) <= word_chars
        AND 2 * len(regexp_extract_all(body, '[0-9]')) <= word_chars
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM split LEFT JOIN covered USING (row_id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_sort(list_distinct(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2)) IF len(words) > 0]
    )) AS shingles
    FROM (SELECT doc_id, {_WORDS.format(_LOWER_CASE)} AS words FROM documents)
), held AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id FROM held a JOIN held b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
    if(n_shingles > 0, min(doc_id) OVER (PARTITION BY shingles), doc_id) AS class_id, component_id
FROM sets JOIN (SELECT doc_id, min(other_id) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""
