-- uses: ranked_projections
SELECT season, week, board_rank, player_id, full_name, position,
       round_even(fantasy_pts * 10, 0) / 10 AS pts, round_even(vor * 10, 0) / 10 AS vor_f, tier
FROM ranked_projections
WHERE teams = 12
