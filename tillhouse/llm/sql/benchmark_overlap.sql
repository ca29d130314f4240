WITH texts AS (
    SELECT * EXCLUDE (text),
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), windows AS (
    SELECT DISTINCT item_id, width, words[start:start + width - 1] AS passage
    FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, greatest(len(words) - 8, 2))) AS start
          FROM texts WHERE doc_id IS NULL AND len(words) > 0)
), passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) + 1)) AS start,
           unnest([words[start:start + width - 1] FOR start IN range(1, len(words) + 1)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows)
    WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
          FROM passages JOIN windows USING (width, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
