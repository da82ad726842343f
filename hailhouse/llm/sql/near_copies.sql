WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT doc_id, other, common = own.n_shingles AND common = theirs.n_shingles AS same
    FROM (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS common
        FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY ALL
    ) JOIN sizes own USING (doc_id) JOIN (SELECT doc_id AS other, n_shingles FROM sizes) theirs USING (other)
    WHERE 100 * common >= 90 * (own.n_shingles + theirs.n_shingles - common)
), reached (doc_id, reached_id) AS (
    SELECT doc_id, doc_id FROM split
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.reached_id
)
SELECT doc_id,
       n_shingles,
       (SELECT min(reached_id) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE links.doc_id = sizes.doc_id AND same), doc_id) AS class_id
FROM sizes
