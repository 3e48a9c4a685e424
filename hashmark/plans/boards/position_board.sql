-- uses: season_values
SELECT season,
       row_number() OVER (PARTITION BY season
                          ORDER BY position, tier, vor DESC, player_id) AS board_rank,
       player_id, position, fantasy_pts_season, vor, tier, n::INT AS positive_count,
       CASE WHEN vor > 0 THEN r END::INT AS position_rank,
       CASE WHEN position_rank IS NULL THEN tier WHEN n < 4 THEN 1
            ELSE greatest(1, ceil(4 * (r - 1) / (n - 1))) END::INT AS coarse_tier
FROM season_values
WHERE teams = 12
