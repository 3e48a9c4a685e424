-- Each rescored projection with the points that were then scored.
-- uses: projections_rescored, weekly_vor
SELECT season, week, player_id, projections_rescored.position, projected_pts,
       fantasy_pts AS actual_pts
FROM projections_rescored LEFT JOIN weekly_vor USING (season, week, player_id)
