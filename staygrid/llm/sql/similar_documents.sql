WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER run, lead(word, 2) OVER run,
        lead(word, 3) OVER run, lead(word, 4) OVER run) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
        FROM texts
    )
    WINDOW run AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place < greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
        GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = one JOIN sizes y ON y.doc_id = other
    WHERE 100 * shared >= 75 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT doc_id, n_shingles,
    (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id
FROM sizes s
