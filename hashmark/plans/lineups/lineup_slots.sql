-- uses: ingest_rosters_weekly, host_players
WITH listed AS (
    SELECT league_id, season, week, entry_no, slot_no::INT AS slot_no, roster_id,
           nullif(id, '0') AS player_id
    FROM ingest_rosters_weekly, unnest(starters) WITH ORDINALITY AS slots(id, slot_no)
)
SELECT league_id, week, entry_no, slot_no, roster_id, player_id, position,
       position || count(*) OVER (PARTITION BY league_id, week, entry_no, position
                                  ORDER BY slot_no) AS slot
FROM listed LEFT JOIN host_players USING (season, player_id)
