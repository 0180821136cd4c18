WITH texts AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS length FROM texts WHERE doc_id IS NULL AND len(words) > 0
), runs AS MATERIALIZED (
    SELECT doc_id, item_id, length, unnest(range(1, len(words) - length + 2)) AS start,
        unnest([array_to_string(words[i:i + length - 1], ' ') FOR i IN range(1, len(words) - length + 2)]) AS run
    FROM texts, lengths
    WHERE doc_id IS NOT NULL OR length = least(len(words), 10)
), hits AS (
    SELECT doc.doc_id, item.item_id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.length)) AS word
    FROM runs doc JOIN runs item USING (run)
    WHERE doc.doc_id IS NOT NULL AND item.doc_id IS NULL
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY 1, 2
