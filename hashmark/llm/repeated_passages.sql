-- Per document: the words covered by a 35-word window that occurs twice, and a digest of the rest.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
), spelled AS (
    SELECT *, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)) AS passage
    FROM placed
), counted AS (
    SELECT *, place + 34 <= n AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM spelled
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
