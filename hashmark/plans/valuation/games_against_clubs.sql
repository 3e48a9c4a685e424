-- Scored lines of players at starting positions whose opponent is known.
-- uses: current_lines, host_players, default_lineup
SELECT season, week, position, player_id, opponent_team, round(pts, 6) AS fantasy_pts
FROM current_lines JOIN host_players USING (season, player_id) JOIN default_lineup USING (position)
WHERE opponent_team IS NOT NULL
