-- The records that archiving the table pages must give, for DuckDB.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), ranked AS (
    SELECT *,
           max(page_id) OVER (PARTITION BY payload_digest) AS holder,
           payload_bytes >= 1000 AND row_number() OVER (PARTITION BY payload_digest ORDER BY page_id DESC) > 1 AS repeats
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(repeats, 'revisit', 'response') AS record_type,
       if(repeats, holder, NULL) AS refers_to
FROM ranked
