-- uses: roster_spots, projections_rescored, league_projections, league_weights, league_lineups
SELECT league_id, week, entry_no, player_id, position, projected_pts,
       if(started, 'sit', 'start') AS advice
FROM (SELECT * FROM roster_spots SEMI JOIN projections_rescored USING (season, week))
LEFT JOIN league_projections USING (league_id, week, player_id)
LEFT JOIN league_lineups USING (league_id, position)
WHERE league_id IN (SELECT league_id FROM league_weights WHERE weight != 0)
QUALIFY started != (row_number() OVER (PARTITION BY league_id, week, entry_no, position
                                       ORDER BY projected_pts DESC, player_id)
                                           <= coalesce(openings, 0))
