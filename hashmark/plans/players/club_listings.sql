-- Every entry of every accepted club roster.
-- uses: accepted_club_rosters
SELECT seq, entry_no, team,
       CASE WHEN json_type(e, '$.playerID') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
            THEN nullif(e ->> '$.playerID', '') END AS player_id,
       CASE WHEN json_type(e, '$.sleeperBotID') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
            THEN nullif(e ->> '$.sleeperBotID', '') END AS sleeper_id,
       CASE WHEN json_type(e, '$.longName') = 'VARCHAR' THEN e ->> '$.longName' END AS full_name,
       CASE WHEN json_type(e, '$.pos') = 'VARCHAR' THEN e ->> '$.pos' END AS pos
FROM accepted_club_rosters,
     unnest(json_extract(doc, '$.body.roster[*]')) WITH ORDINALITY AS entries(e, entry_no)
