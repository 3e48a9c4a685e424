-- uses: ingest_rosters_weekly
WITH held AS (
    SELECT league_id, week, roster_id,
           [id FOR id IN list_distinct(flatten(list(players))) IF id != '0'] AS ids
    FROM ingest_rosters_weekly
    WHERE roster_id IS NOT NULL AND players IS NOT NULL
    GROUP BY league_id, week, roster_id
), steps AS (
    SELECT now.*, past.ids AS past_ids
    FROM held AS now JOIN held AS past
        ON past.league_id = now.league_id AND past.roster_id = now.roster_id
       AND past.week = now.week - 1
), moves AS (
    SELECT league_id, week, roster_id,
           unnest([id FOR id IN ids IF NOT list_contains(past_ids, id)]) AS player_id, 'add' AS move
    FROM steps
    UNION ALL
    SELECT league_id, week, roster_id,
           unnest([id FOR id IN past_ids IF NOT list_contains(ids, id)]), 'drop'
    FROM steps
)
SELECT *, (SELECT min(other.roster_id) FROM moves AS other
           WHERE other.league_id = ours.league_id AND other.week = ours.week
             AND other.player_id = ours.player_id AND other.move != ours.move) AS other_roster_id
FROM moves AS ours
