-- Per document: the words inside a 10-word window of a benchmark item, and a digest of those items.
WITH spelled AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents
          UNION ALL SELECT item_id, true, text FROM benchmark)
), placed AS (
    SELECT id, is_item, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM spelled
), onward AS (
    SELECT *, list(word) OVER (
        PARTITION BY id, is_item ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS phrase
    FROM placed
), wanted AS (
    SELECT id::VARCHAR AS item_id, phrase FROM onward WHERE is_item AND len(phrase) = least(n, 10)
), offered AS (
    SELECT id, place, phrase[:width] AS phrase
    FROM onward, (SELECT DISTINCT len(phrase) AS width FROM wanted)
    WHERE NOT is_item
), hits AS (
    SELECT id, item_id, place + unnest(range(len(phrase))) AS place
    FROM offered JOIN wanted USING (phrase)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM spelled LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
