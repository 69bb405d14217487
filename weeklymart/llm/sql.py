"""DuckDB reference queries for the parts of the corpus queries that can be expressed in plain SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
SELECT page_id, strlen(payload)::BIGINT AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * place + 1, 5))::INT + 1]
            FOR place IN range(32)], '') AS payload_digest,
       CASE WHEN page_id = original THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(original, page_id) AS refers_to
FROM payloads
"""

# Covers only sizes and per-source targets; which documents the mix samples is implementation-defined.
SOURCE_TARGETS = r"""
WITH RECURSIVE sizes AS (
    SELECT doc_id, source, coalesce(len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')), 0) AS size FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes GROUP BY source
), shares AS (
    SELECT 0 AS step, source, source_size, weight, 0::DOUBLE AS target FROM sources
    UNION ALL
    SELECT step + 1, source, source_size, weight,
           CASE WHEN target >= 3 * source_size THEN 3 * source_size
                ELSE weight * sum(CASE WHEN target >= 3 * source_size THEN -2 ELSE 1 END * source_size) OVER ()
                     / sum(CASE WHEN target < 3 * source_size THEN weight END) OVER () END
    FROM shares WHERE step <= (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size, target
FROM sizes JOIN shares ON sizes.source IS NOT DISTINCT FROM shares.source
WHERE step = (SELECT max(step) FROM shares)
"""
