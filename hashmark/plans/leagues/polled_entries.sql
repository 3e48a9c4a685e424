-- Every entry of every accepted matchup payload.
-- uses: accepted_lists
SELECT seq, newest, league_id, week::TINYINT AS week, entry_no::INT AS entry_no,
       TRY_CAST(regexp_extract(e ->> '$.roster_id', '^-?\d+(\.0*)?$') AS INT) AS roster_id,
       TRY_CAST(regexp_extract(e ->> '$.matchup_id', '^-?\d+(\.0*)?$') AS INT) AS matchup_id,
       TRY_CAST(regexp_extract(e ->> '$.points', '^[-+.0-9eE]+$') AS DOUBLE) AS points,
       TRY_CAST(regexp_extract(e ->> '$.custom_points', '^[-+.0-9eE]+$') AS DOUBLE)
           AS custom_points,
       CASE WHEN json_type(e, '$.starters') = 'ARRAY'
            THEN [if(json_type(id) IN ('VARCHAR', 'UBIGINT', 'BIGINT'), id ->> '$', NULL)
                  FOR id IN json_extract(e, '$.starters[*]')] END AS starters,
       CASE WHEN json_type(e, '$.players') = 'ARRAY'
            THEN [if(json_type(id) IN ('VARCHAR', 'UBIGINT', 'BIGINT'), id ->> '$', NULL)
                  FOR id IN json_extract(e, '$.players[*]')] END AS players
FROM accepted_lists, unnest(json_extract(doc, '$[*]')) WITH ORDINALITY AS teams(e, entry_no)
WHERE feed = 'matchup_payloads'
