-- Documents are linked if their sets of four-word shingles have a Jaccard similarity of 0.85 or more.
WITH RECURSIVE
words AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row_no,
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
sets AS (
    SELECT
        row_no,
        doc_id,
        list_distinct([
            array_to_string(words[place + 1:place + 4], ' ')
            FOR place IN range(greatest(len(words) - 3, least(len(words), 1)))
        ]) AS shingles
    FROM words
),
holdings AS (SELECT row_no, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT one.row_no, other.row_no AS partner
    FROM holdings AS one JOIN holdings AS other USING (shingle)
    GROUP BY one.row_no, other.row_no, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached (row_no, member) AS (
    SELECT row_no, row_no FROM sets
    UNION
    SELECT reached.row_no, links.partner FROM reached JOIN links ON links.row_no = reached.member
),
classes AS (
    SELECT reached.row_no, min(sets.doc_id) AS component_id, count(*) AS component_size
    FROM reached JOIN sets ON sets.row_no = reached.member
    GROUP BY reached.row_no
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, component_size
FROM sets JOIN classes USING (row_no)
