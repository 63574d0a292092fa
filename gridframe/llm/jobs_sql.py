"""Brute-force DuckDB reference queries for the model-independent outputs of the text jobs."""

_WORD = r"'[^\x20\x09-\x0D]+'"
_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_LOWER_WORDS = (
    f"regexp_extract_all(translate(coalesce(text, ''), {_LOWER_CASE}), {_WORD})"
)

# The word 5-gram starting at each position. N-grams near the end of a text are truncated.
_NGRAMS_CTE = """runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER five AS run, count(*) OVER five = 5 AS is_whole
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded)
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING))"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents),
{_NGRAMS_CTE},
shingles AS (SELECT DISTINCT doc_id, run AS shingle FROM runs WHERE is_whole OR place = 1),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON one = a.doc_id JOIN sizes b ON other = b.doc_id
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

ARCHIVE_PAGES = """
WITH digested AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(1, 160, 5), lambda i:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i:i + 4])::INT]
    ), '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM digested
"""

SITE_VERDICTS = f"""
WITH
rules(rule_host, rule_path, verdict) AS (VALUES
    ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
    ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), {_LOWER_CASE}) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
"""

QUALITY_COUNTS = f"""
WITH
worded AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD}) AS words,
        list_filter(string_split(body, chr(10)), lambda x: regexp_matches(x, {_WORD})) AS lines
    FROM documents),
{_NGRAMS_CTE},
repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[ \\t-\\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM worded LEFT JOIN repeated USING (doc_id)
"""

# This query requires an additional `held_out` column on `documents`.
UNIGRAM_SCORES = f"""
WITH
tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_LOWER_WORDS}, ' ')) AS token FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    fsum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
