-- Both sides of every proper game, each with its opponent.
-- uses: ingest_rosters_weekly
WITH paired AS (
    SELECT league_id, season, week, matchup_id, roster_id, starters,
           coalesce(custom_points, points) AS score
    FROM ingest_rosters_weekly
    QUALIFY count(*) OVER (PARTITION BY league_id, week, matchup_id) = 2 AND score IS NOT NULL
)
SELECT us.*, them.roster_id AS opponent_id, them.score AS conceded
FROM paired AS us JOIN paired AS them USING (league_id, week, matchup_id)
WHERE us.roster_id != them.roster_id
