-- uses: weekly_vor
SELECT season, player_id, position, count(*)::INT AS games,
       round(quantile_cont(fantasy_pts, 0.1), 6) AS floor_pts,
       round(quantile_cont(fantasy_pts, 0.5), 6) AS median_pts,
       round(quantile_cont(fantasy_pts, 0.9), 6) AS ceiling_pts,
       (count(*) FILTER (tier = 1))::INT AS boom_weeks,
       (count(*) FILTER (fantasy_pts < replacement_pts / 2))::INT AS bust_weeks,
       coalesce(sum(vor) FILTER (vor > 0), 0) AS best_ball_vor
FROM weekly_vor
WHERE vor IS NOT NULL
GROUP BY season, player_id, position
