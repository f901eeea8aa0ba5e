WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), grouped AS (
    SELECT *, max(page_id) OVER (PARTITION BY payload) AS largest FROM payloads
), decided AS (
    SELECT *, strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest AS revisits FROM grouped
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(revisits, 'revisit', 'response') AS record_type, if(revisits, largest, NULL) AS refers_to
FROM decided
