-- Each distinct player of each weekly roster.
-- uses: ingest_rosters_weekly
SELECT league_id, season, week, entry_no, player_id, bool_or(listed_as = 'starter') AS started
FROM (
    SELECT *, unnest(starters) AS player_id, 'starter' AS listed_as FROM ingest_rosters_weekly
    UNION ALL SELECT *, unnest(players), 'player' FROM ingest_rosters_weekly
)
WHERE player_id != '0'
GROUP BY ALL
