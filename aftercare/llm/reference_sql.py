"""Brute-force DuckDB reference implementations of three corpus queries, used for expected results in tests."""

from aftercare.llm.quality_rules import STOP_WORDS

NEAR_DUPLICATES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(list_transform(
        range(greatest(len(words) - 4, least(len(words), 1))), lambda i: array_to_string(words[i + 1 : i + 5], ' ')
    )) AS shingles
    FROM texts
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM entries a JOIN entries b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other, origin FROM reached JOIN links ON one = doc_id WHERE origin < other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(origin) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

QUALITY_RULE_VERDICTS = rf"""
WITH texts AS (
    SELECT doc_id, body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
), windows AS (
    SELECT doc_id, unnest(range(len(words) - 7)) AS start,
        unnest(list_transform(range(len(words) - 7), lambda i: array_to_string(words[i + 1 : i + 8], ' '))) AS passage
    FROM texts
), repeats AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_repeat_words
    FROM (
        SELECT doc_id, unnest(range(start, start + 8)) AS word_no
        FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
    )
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
        len(list_filter(words, lambda word: list_contains({STOP_WORDS}, lower(word)))) AS n_stop_words,
        len(list_filter(range(1, len(words)), lambda i: words[i] = words[i + 1])) AS n_doubled_words,
        len(lines) AS n_lines,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 20 THEN 'length' END,
        CASE WHEN n_repeat_words > 0.3 * n_words THEN 'repeated_passages' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 10 * n_words THEN 'word_length' END,
        CASE WHEN n_symbols > 0.1 * n_words THEN 'symbols' END,
        CASE WHEN n_capitals > 0.3 * word_chars THEN 'capitals' END,
        CASE WHEN n_stop_words < 0.02 * n_words THEN 'stop_words' END,
        CASE WHEN n_doubled_words > 0.3 * n_words THEN 'doubled_words' END,
        CASE WHEN n_dup_lines > 0.5 * n_lines THEN 'duplicate_lines' END,
        CASE WHEN n_words < 3 * n_lines THEN 'line_length' END
    ) AS reasons
    FROM measures
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed, reasons = '' AS kept, reasons
FROM judged
"""

NEAREST_EMBEDDINGS = """
WITH codes AS (
    SELECT vec_id,
        array_to_string(list_transform(embedding, lambda x: if(x > 0 AND NOT isnan(x), '1', '0')), '')::BIT AS code
    FROM embeddings
    WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id AS neighbour_id, bit_count(xor(q.code, c.code))::INTEGER AS distance
    FROM codes q JOIN codes c ON bit_length(q.code) = bit_length(c.code)
    WHERE q.vec_id % 20 = 0
)
SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id)::INTEGER AS rank
FROM distances
QUALIFY rank <= 10
"""
