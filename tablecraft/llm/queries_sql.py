"""Naive DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 3, 2)),
        lambda start: array_to_string(words[start:start + 4], ' '))) AS shingle
    FROM words WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS n_shared
    FROM shingles one JOIN shingles other USING (shingle)
    WHERE one.doc_id <> other.doc_id GROUP BY ALL),
links AS (
    SELECT shared.doc_id, partner
    FROM shared JOIN sizes one USING (doc_id) JOIN sizes other ON other.doc_id = partner
    WHERE 100 * n_shared >= 80 * (one.n_shingles + other.n_shingles - n_shared)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member)
SELECT doc_id, n_shingles,
    (SELECT min(member) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        unhex(sha1(payload))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM pages)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda place:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || substr(bits, 5 * place + 1, 5))::INTEGER]
    ), '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""
