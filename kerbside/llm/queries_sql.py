"""DuckDB SQL equivalents of the `queries` results that can be expressed in SQL."""

from kerbside.llm import line_rules as rules


def _sql_string_literal(pattern: str) -> str:
    return "'" + pattern.replace("'", "''") + "'"


_WORD_PATTERN_SQL = _sql_string_literal(rules.WORD_PATTERN)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                                'abcdefghijklmnopqrstuvwxyz'), {_WORD_PATTERN_SQL}) AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (SELECT doc_id, unnest([array_to_string(words[start:start + 3], ' ')
                                 FOR start IN range(1, greatest(len(words) - 2, 2))]) AS shingle
          FROM worded WHERE len(words) > 0)),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
shared AS (
    SELECT ours.doc_id AS a, theirs.doc_id AS b, count(*) AS common
    FROM shingles ours JOIN shingles theirs USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.size + y.size - common)),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(other) AS component_id,
       doc_id = min(other) AS kept
FROM reachable LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""

LINE_RULE_RESULTS = f"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words,
           string_split(body, chr(10)) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[n:n + 4], ' ') FOR n IN range(1, len(words) - 3)]) AS five
    FROM parts),
repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place
          FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1))
    GROUP BY doc_id),
judged AS (
    SELECT *, length(line) AS size, regexp_matches(line, {_WORD_PATTERN_SQL}) AS has_word,
           len(regexp_extract_all(line, {_sql_string_literal(rules.MENU_SEPARATOR_PATTERN)})) + 1 AS entries,
           CASE WHEN NOT has_word THEN NULL
                WHEN size <= 25 * entries
                 AND (entries > 1 OR regexp_matches(line, {_sql_string_literal(rules.LINK_PATTERN)})) THEN 'navigation'
                WHEN size <= 200 AND regexp_matches(line, {_sql_string_literal(rules.NOTICE_PATTERN)}) THEN 'boilerplate'
                WHEN 20 * len(regexp_extract_all(line, {_sql_string_literal(rules.SYMBOL_RUN_PATTERN)})) > size
                  OR NOT regexp_matches(line, {_sql_string_literal(rules.SENTENCE_END_PATTERN)}) THEN 'punctuation'
           END AS failed
    FROM (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS line_no FROM parts)),
by_line AS (
    SELECT doc_id, count(*) FILTER (has_word) - count(DISTINCT line) FILTER (has_word) AS doubled,
           count(*) FILTER (failed = 'navigation') AS n_navigation_lines,
           count(*) FILTER (failed = 'boilerplate') AS n_boilerplate_lines,
           count(*) FILTER (failed = 'punctuation') AS n_punctuation_lines,
           sum(if(failed IS NULL, 0, size))::BIGINT AS removed_chars, sum(size) AS line_chars,
           string_agg(line, chr(10) ORDER BY line_no) FILTER (failed IS NULL) AS clean_text
    FROM judged GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       len(regexp_extract_all(body, {_sql_string_literal(rules.SYMBOL_PATTERN)})) AS n_symbols, doubled AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND 100 * removed_chars <= 40 * line_chars AS kept,
       n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, removed_chars,
       md5(coalesce(clean_text, '')) AS clean_text_md5
FROM parts JOIN by_line USING (doc_id) LEFT JOIN repeats USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH hashed AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digits,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', 1 + (
           ('0x' || substr(digits, 1 + n // 4 * 5, 5))::BIGINT >> (15 - n % 4 * 5)) % 32, 1)
           FOR n IN range(32)], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to
FROM hashed
"""
