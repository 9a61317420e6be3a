WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, array_to_string(run, ' ') AS shingle
    FROM (
        SELECT
            doc_id,
            place,
            list(word) OVER (
                PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING
            ) AS run
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
        )
    )
    WHERE len(run) = 3 OR place = 1
),
sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS size
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT source, target
    FROM shared JOIN sizes a ON a.doc_id = source JOIN sizes b ON b.doc_id = target
    WHERE 100 * shared.size >= 85 * (a.size + b.size - shared.size)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, target FROM reach JOIN links ON reached = source
)
SELECT
    doc_id,
    coalesce(any_value(size), 0) AS n_shingles,
    min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM reach LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
