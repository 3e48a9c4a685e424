-- uses: ingest_rosters_weekly, roster_spots, projections_rescored, default_lineup
SELECT league_id, week, position,
       (row_number() OVER (PARTITION BY league_id, week, position
                           ORDER BY projected_pts DESC, player_id))::INT AS target_rank,
       season, player_id, projected_pts
FROM (SELECT DISTINCT league_id, season, week FROM ingest_rosters_weekly)
JOIN projections_rescored USING (season, week)
JOIN default_lineup USING (position)
ANTI JOIN roster_spots USING (league_id, week, player_id)
QUALIFY target_rank <= 3
