-- uses: season_values, ingest_player_directory
WITH names AS (
    SELECT sleeper_id, full_name, team FROM ingest_player_directory
    QUALIFY row_number() OVER (PARTITION BY sleeper_id ORDER BY player_id) = 1
)
SELECT teams, season, player_id, position, fantasy_pts_season, replacement_pts, vor, tier,
       coalesce(full_name, '–') AS full_name, team
FROM season_values LEFT JOIN names ON sleeper_id = player_id
