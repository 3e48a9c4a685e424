-- uses: season_vor, current_lines
SELECT season, player_id, position, games, fantasy_pts_season,
       CASE WHEN position IS NOT NULL
            THEN rank() OVER (PARTITION BY season, position ORDER BY fantasy_pts_season DESC)
       END AS position_rank
FROM season_vor
JOIN (SELECT season, player_id, count(*)::INT AS games FROM current_lines GROUP BY ALL)
USING (season, player_id)
