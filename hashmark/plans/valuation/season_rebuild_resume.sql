-- uses: current_lines, season_vor
SELECT season, weekly_rows, unmatched_rows, count(player_id) AS total_rows,
       count(player_id) AS vor_rows, count(*) FILTER (vor > 0) AS positive_rows,
       coalesce(sum(fantasy_pts_season::DOUBLE), 0) AS points
FROM (
    SELECT season, count(*) AS weekly_rows, count(*) - count(player_id) AS unmatched_rows
    FROM current_lines GROUP BY season
) LEFT JOIN season_vor USING (season)
GROUP BY season, weekly_rows, unmatched_rows
