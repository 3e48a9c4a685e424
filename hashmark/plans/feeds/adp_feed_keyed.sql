WITH payloads AS (
    SELECT DISTINCT seq, season, teams, page, TRY_CAST(payload AS JSON) AS doc
    FROM adp_payloads WHERE source = 'keyed'
), entries AS (
    SELECT seq, entry_no::INT AS entry_no, season::SMALLINT AS season, teams, page,
           CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN e ->> '$.name' END AS full_name,
           CASE WHEN json_type(e, '$.position') = 'VARCHAR' THEN e ->> '$.position' END AS position,
           CASE WHEN json_type(e, '$.adp') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
                THEN e ->> '$.adp' END AS quoted
    FROM payloads,
         unnest(CASE WHEN json_type(doc, '$.players') = 'OBJECT'
                     THEN json_extract(doc, '$.players.*')
                         ELSE json_extract(doc, '$.overall[*]') END)
             WITH ORDINALITY AS records(e, entry_no)
)
SELECT * EXCLUDE (quoted), TRY_CAST(regexp_extract(quoted, '^[-+.0-9eE]+$') AS DOUBLE) AS adp
FROM entries
WINDOW payload AS (PARTITION BY seq)
QUALIFY least(count(full_name) OVER payload, count(position) OVER payload,
              count(quoted) OVER payload) > 0
