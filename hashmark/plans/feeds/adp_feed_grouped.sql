WITH payloads AS (
    SELECT DISTINCT seq, season, teams, page, TRY_CAST(payload AS JSON) AS doc
    FROM adp_payloads WHERE source = 'grouped'
), entries AS (
    SELECT seq, entry_no::INT AS entry_no, season::SMALLINT AS season, teams, page,
           [e ->> p FOR p IN ['$.full_name', '$.name', '$.player_name']
            IF json_type(e, p) = 'VARCHAR'][1] AS full_name,
           [e ->> p FOR p IN ['$.position', '$.pos'] IF json_type(e, p) = 'VARCHAR'][1] AS position,
           [e ->> p FOR p IN ['$.adp', '$.overall', '$.average_pick']
            IF json_type(e, p) NOT IN ('NULL', 'OBJECT', 'ARRAY', 'BOOLEAN')][1] AS quoted
    FROM payloads,
         unnest([r FOR r IN json_extract(doc, '$[*]') || json_extract(doc, '$.*[*]')
                 IF json_type(r) = 'OBJECT']) WITH ORDINALITY AS records(e, entry_no)
)
SELECT * EXCLUDE (quoted), TRY_CAST(regexp_extract(quoted, '^[-+.0-9eE]+$') AS DOUBLE) AS adp
FROM entries
WINDOW payload AS (PARTITION BY seq)
QUALIFY least(count(full_name) OVER payload, count(position) OVER payload,
              count(quoted) OVER payload) > 0
