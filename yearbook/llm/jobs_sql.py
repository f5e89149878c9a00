"""DuckDB SQL reference implementations of selected corpus jobs."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
compared AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END
        AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM compared
"""

_LOWER_CASE = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

BACKOFF_SCORES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_LOWER_CASE}), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (SELECT doc_id, unnest(words) AS w, generate_subscripts(words, 1) AS place FROM texts),
ngrams AS (
    SELECT *, lag(w) OVER text AS v, lag(w, 2) OVER text AS u
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
counted AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(w) OVER (PARTITION BY w) - count(w) OVER (PARTITION BY w, doc_id) AS c1,
        count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY v, w, doc_id) AS c2,
        count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY u, v, w, doc_id) AS c3
    FROM ngrams
),
scored AS (
    SELECT doc_id, c1 = 0 AS is_unknown, least(place, 3) - sign(c1) - sign(c2) - sign(c3) AS steps,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER text WHEN c2 > 0 THEN c2 / lag(c1) OVER text
            ELSE greatest(c1, 1) / greatest(c0, 1) END AS frequency
    FROM counted WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(steps) AS n_words, coalesce(sum(steps), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (is_unknown) AS n_unknown,
    coalesce(sum(log10(frequency) + steps * log10(0.4)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

DEDUPLICATED_LINES = rf"""
WITH texts AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_LOWER_CASE}) AS key
    FROM lines
),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
),
judged AS (SELECT keyed.*, coalesce(doc_id < keeper, false) AS goes FROM keyed LEFT JOIN common USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""
