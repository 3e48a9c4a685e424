-- uses: current_leagues, ingest_league_teams, ingest_rosters_weekly, ingest_weekly_stats
SELECT table_name, season::SMALLINT AS season, week::TINYINT AS week, count(*) AS row_count,
       count(DISTINCT id) AS id_count
FROM (
    SELECT 'league' AS table_name, season, 0 AS week, league_id AS id FROM current_leagues
    UNION ALL SELECT 'team', 0, 0, team_id FROM ingest_league_teams
    UNION ALL SELECT 'roster_weekly', season, week, league_id FROM ingest_rosters_weekly
    UNION ALL SELECT 'actual_weekly', season, week, player_id FROM ingest_weekly_stats
)
GROUP BY ALL
