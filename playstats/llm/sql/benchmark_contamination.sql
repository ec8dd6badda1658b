WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), words AS (
    SELECT kind, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS start FROM split
), stretches AS (
    SELECT kind, id, n_words, start,
           list(word) OVER (PARTITION BY kind, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM words
), windows AS (
    SELECT id AS item_id, words FROM stretches WHERE kind = 'item' AND len(words) = least(n_words, 10)
), hits AS (
    SELECT stretches.id AS doc_id, item_id, unnest(range(start, start + size)) AS hit
    FROM stretches, (SELECT DISTINCT len(words) AS size FROM windows), windows
    WHERE kind = 'document' AND len(windows.words) = size AND windows.words = stretches.words[1:size]
), summary AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS items
    FROM hits GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN summary ON summary.doc_id = split.id
WHERE kind = 'document'
