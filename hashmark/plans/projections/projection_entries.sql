-- Every entry of every accepted projection payload.
-- uses: accepted_projections
SELECT seq, newest, season, week, page, entry_no::INT AS entry_no, e,
       CASE WHEN json_type(e, '$.playerID') IN ('VARCHAR', 'UBIGINT', 'BIGINT')
            THEN e ->> '$.playerID' END AS player_id,
       CASE WHEN json_type(e, '$.pos') = 'VARCHAR' THEN upper(e ->> '$.pos') END AS position,
       coalesce(TRY_CAST(regexp_extract(e ->> '$.fantasyPointsDefault.PPR', '^[-+.0-9eE]+$')
                         AS DOUBLE), 0) AS fantasy_pts,
       CASE WHEN json_type(e, '$.longName') = 'VARCHAR' THEN e ->> '$.longName' END AS full_name
FROM accepted_projections,
    unnest(list_filter(json_extract(players, '$.*'), lambda m: json_type(m) = 'OBJECT'))
    WITH ORDINALITY AS members(e, entry_no)
