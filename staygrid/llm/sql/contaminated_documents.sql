WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
placed AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word,
        unnest(range(len(words))) AS place
    FROM texts
),
ahead AS (
    SELECT is_item, id, n_words, place, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS ten_words
    FROM placed
),
windows AS (
    SELECT id AS item_id, len(ten_words) AS n, ten_words AS passage
    FROM ahead
    WHERE is_item AND len(ten_words) = least(n_words, 10)
),
passages AS (
    SELECT id, place, ten_words[1:n] AS passage
    FROM ahead
    JOIN (SELECT DISTINCT n FROM windows) ON n <= len(ten_words)
    WHERE NOT is_item
),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (
        SELECT id, item_id, unnest(range(place, place + n)) AS word
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
