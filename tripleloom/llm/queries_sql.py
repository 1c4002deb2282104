"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

ARCHIVE_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id,
           coalesce(html, '') AS payload,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id,
       strlen(payload) AS payload_bytes,
       array_to_string(
           [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, 5 * i + 1, 5))::INT + 1, 1)
            FOR i IN range(32)],
           ''
       ) AS payload_digest,
       IF(page_id IS NOT DISTINCT FROM response_id, 'response', 'revisit') AS record_type,
       IF(page_id IS NOT DISTINCT FROM response_id, NULL, response_id) AS refers_to
FROM payloads
"""
