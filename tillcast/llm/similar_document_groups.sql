WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', words[i], words[i + 1], words[i + 2])
                                    FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM split WHERE len(words) > 0),
sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
shared AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id, count(*) AS n_shared
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one_id, other_id
    FROM shared JOIN sizes AS one ON one.doc_id = one_id JOIN sizes AS other ON other.doc_id = other_id
    WHERE 100 * n_shared >= 85 * (one.n_shingles + other.n_shingles - n_shared)),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other_id FROM reach JOIN links ON one_id = reached)
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(reached) AS component_id,
       min(reached) = doc_id AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
