-- uses: current_lines
SELECT seq, player_id, season, week, pass_yds, pass_tds, pass_ints, rush_yds, rush_tds, rec_rec,
       rec_yds, rec_tds, fumbles_lost
FROM current_lines
