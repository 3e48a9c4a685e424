-- uses: ranked_projections
SELECT teams, season, week, board_rank, full_name, position, fantasy_pts AS fantasy_pts_season,
       vor, tier
FROM ranked_projections
WHERE board_rank <= 150
