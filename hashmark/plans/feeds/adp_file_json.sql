WITH files AS (
    SELECT file_id, season, lower(file_name) AS name,
           regexp_replace(content, '^\x{FEFF}', '') AS text, TRY_CAST(text AS JSON) AS doc
    FROM adp_files
), shaped AS (
    SELECT file_id, season, CASE
        WHEN name LIKE '%.ndjson'
            THEN [TRY_CAST(l AS JSON) FOR l IN string_split(text, chr(10))
                IF regexp_matches(l, '\S')]
        WHEN name NOT LIKE '%.json' THEN NULL
        WHEN json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
        WHEN json_type(doc, ['$.full_name', '$.position', '$.adp']) = ['OBJECT', 'OBJECT', 'OBJECT']
            THEN [json_object('full_name', json_extract(doc, '$.full_name."' || label || '"'),
                              'position', json_extract(doc, '$.position."' || label || '"'),
                              'adp', json_extract(doc, '$.adp."' || label || '"'))
                  FOR label IN json_keys(doc, '$.full_name')]
        END AS records
    FROM files
)
SELECT file_id, entry_no::INT AS entry_no, season::SMALLINT AS season,
       CASE WHEN json_type(e, '$.full_name') = 'VARCHAR' THEN e ->> '$.full_name' END AS full_name,
       CASE WHEN json_type(e, '$.position') = 'VARCHAR' THEN e ->> '$.position' END AS position,
       TRY_CAST(regexp_extract(e ->> '$.adp', '^[-+.0-9eE]+$') AS DOUBLE) AS adp
FROM shaped, unnest(records) WITH ORDINALITY AS entries(e, entry_no)
QUALIFY bool_and(json_type(e) IS NOT DISTINCT FROM 'OBJECT') OVER (PARTITION BY file_id)
