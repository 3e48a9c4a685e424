-- uses: current_lines
SELECT seq, gsis_id, season, week, player_id, round(pts, 6) AS fantasy_pts FROM current_lines
