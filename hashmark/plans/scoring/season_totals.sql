-- uses: current_lines
SELECT season, player_id, round(sum(pts), 6)::FLOAT AS fantasy_pts_season
FROM current_lines
WHERE player_id IS NOT NULL
GROUP BY ALL
