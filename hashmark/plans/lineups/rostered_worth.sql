-- What each team's players are projected for after each week, and the openings at their positions.
-- uses: ingest_rosters_weekly, league_projections, league_lineups
WITH teams AS (
    SELECT * FROM ingest_rosters_weekly WHERE roster_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY league_id, week, roster_id ORDER BY entry_no) = 1
), worths AS (
    SELECT league_id, held.week, roster_id, player_id, sum(projected_pts) AS worth,
           arg_min(position, later.week) AS position
    FROM (SELECT DISTINCT league_id, week, roster_id, unnest(players) AS player_id FROM teams) AS held
    JOIN league_projections AS later USING (league_id, player_id)
    WHERE later.week > held.week
    GROUP BY ALL
)
SELECT worths.*, greatest(openings, 0) AS openings
FROM worths LEFT JOIN league_lineups USING (league_id, position)
