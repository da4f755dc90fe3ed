"""Brute-force DuckDB reference queries that compute expected results for corpus job tests."""

NEAR_DUPLICATE_CLASSES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^ \t-\r]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
    FROM split WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS n
    FROM shingles l JOIN shingles r USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM common c JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * c.n >= 75 * (l.n + r.n - c.n)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, b FROM reach JOIN links ON a = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

REPEAT_REMOVAL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS first, unnest(list_transform(
        range(1, len(words) - 18), lambda i: array_to_string(words[i:i + 19], ' '))) AS passage
    FROM split
), repeats AS (
    SELECT doc_id, first FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, first) > 1
), removed AS (
    SELECT doc_id, unnest(range(first, first + 20)) AS place FROM repeats
), placed AS (
    SELECT doc_id, unnest(range(1, len(words) + 1)) AS place, unnest(words) AS word FROM split
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY html) AS latest
    FROM pages
), decided AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < latest AS is_revisit FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, latest, NULL) AS refers_to,
    true AS intact
FROM decided
"""
