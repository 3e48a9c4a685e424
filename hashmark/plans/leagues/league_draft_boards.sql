-- uses: league_values
SELECT league_id,
       (row_number() OVER (PARTITION BY league_id
                           ORDER BY tier, vor DESC, pts DESC, player_id))::INT AS board_rank,
       season, player_id, position, pts AS fantasy_pts_season, vor, tier
FROM league_values
WHERE position IS NULL OR position NOT IN ('DB', 'DL', 'LB', 'P')
QUALIFY board_rank <= 150
