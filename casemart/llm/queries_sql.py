"""Brute-force DuckDB SQL reference implementations of the corpus queries. Suitable for small tables only."""

_FOLD_ASCII = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

# Base32-encode the SHA-1 digest: every five hex digits map to four base32 digits.
ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
records AS (SELECT *, sha1(payload) AS hex, max(page_id) OVER (PARTITION BY payload) AS response FROM payloads)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
            1 + ((('0x' || substr(hex, 1 + place // 4 * 5, 5))::BIGINT >> (15 - place % 4 * 5)) & 31), 1)
        FOR place IN range(32)], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM records
"""

# Covers rule-based verdicts only. The verdict is null for URLs that fall back to the learnt templates.
RULED_URLS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
        ('allow', 'org', '/fr/')
),
urls AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''), {_FOLD_ASCII}) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
FROM urls LEFT JOIN rules
    ON (urls.host = rules.host OR ends_with(urls.host, '.' || rules.host)) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

EMBEDDING_GROUPS = """
WITH RECURSIVE comparable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM comparable a JOIN comparable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id,
    (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id,
    vec_id = component_id AS kept
FROM reached
GROUP BY vec_id
"""

_WORDS = rf"regexp_extract_all(translate(coalesce(text, ''), {_FOLD_ASCII}), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT DISTINCT item_id, width, words[place:place + width - 1] AS phrase
    FROM items, generate_series(1, len(words) - width + 1) AS places(place)
    WHERE width > 0
),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
openings AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM placed
),
phrases AS (
    SELECT doc_id, place, ahead[1:unnest((SELECT list(DISTINCT width) FROM windows))] AS phrase FROM openings
),
hits AS (SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit FROM phrases JOIN windows USING (phrase)),
quoted AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hits GROUP BY doc_id
)
SELECT doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    item_ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN quoted USING (doc_id)
"""
