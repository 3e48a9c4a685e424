-- uses: current_lines
SELECT seq, player_id, season, week, pass_ints, rush_tds, rec_rec, rec_yds, rec_tds, fumbles_lost,
       0::DOUBLE AS two_pt,
       round(0.04 * coalesce(pass_yds, 0) + 4 * coalesce(pass_tds, 0)
             + 0.1 * coalesce(rush_yds, 0), 6) AS fantasy_pts
FROM current_lines
