-- uses: lineup_points, scored_spots, host_players, league_lineups
WITH chosen AS (
    SELECT league_id, week, entry_no, player_id, pts
    FROM scored_spots JOIN host_players USING (season, player_id)
    JOIN league_lineups USING (league_id, position)
    QUALIFY row_number() OVER (PARTITION BY league_id, week, entry_no, position
                               ORDER BY coalesce(pts, 0) DESC, player_id) <= openings
)
SELECT league_id, week, entry_no, roster_id,
       coalesce(list(player_id ORDER BY player_id) FILTER (player_id IS NOT NULL), [])
           AS best_lineup,
       round(coalesce(sum(pts), 0), 6) AS best_pts, round(best_pts - starter_pts, 6) AS missed_pts
FROM lineup_points LEFT JOIN chosen USING (league_id, week, entry_no)
GROUP BY league_id, week, entry_no, roster_id, starter_pts
