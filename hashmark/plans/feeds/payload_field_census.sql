-- uses: accepted_lists
WITH RECURSIVE nodes(feed, seq, keys, node) AS (
    SELECT feed, seq, []::VARCHAR[], unnest(json_extract(doc, '$[*]')) FROM accepted_lists
    UNION ALL
    SELECT feed, seq, list_append(keys, unnest(json_keys(node))), unnest(json_extract(node, '$.*'))
    FROM nodes WHERE json_type(node) = 'OBJECT'
)
SELECT feed, array_to_string(keys, '.') AS path,
       CASE coalesce(json_type(node), 'NULL')
           WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
           WHEN 'NULL' THEN 'null' ELSE 'number' END AS json_type,
       count(*) AS entries, count(DISTINCT seq) AS payloads, min(seq) AS first_seq
FROM nodes
WHERE json_type(node) IS DISTINCT FROM 'OBJECT'
GROUP BY ALL
