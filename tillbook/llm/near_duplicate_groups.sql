WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT
        doc_id,
        if(len(words) < 2, words, list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
            AS shingles,
        len(shingles) AS n_shingles
    FROM worded
),
postings AS (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.doc_id, other.doc_id AS neighbour
    FROM postings AS one
    JOIN postings AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
),
reachable AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reachable.doc_id, neighbour FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sets
JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
