WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
word AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
),
shingle AS (
    SELECT DISTINCT doc_id,
        string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM word
    QUALIFY place <= greatest(total - 4, 1)
),
sized AS (
    SELECT doc_id, count(run) AS size FROM documents LEFT JOIN shingle USING (doc_id) GROUP BY doc_id
),
member AS (
    SELECT * FROM shingle JOIN sized USING (doc_id)
),
link AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM member one JOIN member other ON one.run = other.run AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 75 * (one.size + other.size - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sized
    UNION SELECT reached.doc_id, link.other_id FROM reached JOIN link ON link.doc_id = reached.other_id
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.doc_id = sized.doc_id) AS component_id,
    (SELECT count(*) FROM link WHERE link.doc_id = sized.doc_id) AS n_links
FROM sized
