WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_page
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    -- Every five hexadecimal digits make four digits of base 32.
    array_to_string(list_transform(range(32), lambda i: 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
        ((('0x' || substr(hex, i // 4 * 5 + 1, 5))::BIGINT >> (15 - i % 4 * 5)) & 31) + 1
    ]), '') AS payload_digest,
    if(page_id = first_page, 'response', 'revisit') AS record_type,
    nullif(first_page, page_id) AS refers_to
FROM payloads
