WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, text FROM benchmark
),
split AS (
    SELECT
        doc_id,
        item_id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
),
widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM split WHERE doc_id IS NULL AND words <> []
),
runs AS (
    SELECT
        doc_id,
        item_id,
        place,
        word_count,
        list(word) OVER (
            PARTITION BY doc_id, item_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS run
    FROM (
        SELECT
            doc_id,
            item_id,
            len(words) AS word_count,
            unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM split
    )
),
windows AS (
    SELECT doc_id, item_id, place, width, array_to_string(run[:width], ' ') AS phrase
    FROM runs JOIN widths ON len(run) >= width
    WHERE doc_id IS NOT NULL OR width = least(word_count, 13)
),
hits AS (
    SELECT d.doc_id, i.item_id, unnest(range(d.place, d.place + d.width)) AS place
    FROM windows d JOIN windows i USING (phrase)
    WHERE d.doc_id IS NOT NULL AND i.doc_id IS NULL
),
per_document AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hit, 0) AS n_hit,
    coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN per_document USING (doc_id)
WHERE doc_id IS NOT NULL
