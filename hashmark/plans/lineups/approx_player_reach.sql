-- uses: ingest_rosters_weekly
SELECT coalesce(season, 0)::SMALLINT AS season, player_id, count(DISTINCT league_id) AS leagues,
       count(DISTINCT (league_id, roster_id)) FILTER (roster_id IS NOT NULL) AS teams
FROM (SELECT league_id, season, roster_id, unnest(players) AS player_id FROM ingest_rosters_weekly)
WHERE player_id != '0'
GROUP BY player_id, ROLLUP (season)
