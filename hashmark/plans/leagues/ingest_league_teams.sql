-- uses: accepted_lists
SELECT league_id, entry_no::INT AS entry_no,
       CASE WHEN json_type(e, '$.user_id') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
            THEN e ->> '$.user_id' END AS team_id,
       CASE WHEN json_type(e, '$.display_name') = 'VARCHAR' THEN e ->> '$.display_name' END
           AS owner,
       CASE WHEN json_type(e, '$.avatar') = 'VARCHAR' THEN e ->> '$.avatar' END AS avatar,
       CASE WHEN json_type(e, '$.is_owner') = 'BOOLEAN'
            THEN (e ->> '$.is_owner') = 'true' END AS is_owner,
       CASE WHEN json_type(e, '$.is_bot') = 'BOOLEAN' THEN (e ->> '$.is_bot') = 'true' END
           AS is_bot,
       CASE WHEN json_type(e, '$.metadata.team_name') = 'VARCHAR'
            THEN e ->> '$.metadata.team_name' END AS metadata_team_name,
       CASE WHEN json_type(e, '$.metadata.mascot.kind') = 'VARCHAR'
            THEN e ->> '$.metadata.mascot.kind' END AS metadata_mascot_kind
FROM accepted_lists, unnest(json_extract(doc, '$[*]')) WITH ORDINALITY AS users(e, entry_no)
WHERE feed = 'league_user_payloads' AND newest
