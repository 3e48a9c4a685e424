-- The matched box scores in long form, for scoring under rules that are data.
-- uses: current_lines
SELECT season, week, player_id, stat, coalesce(amount, 0) AS amount
FROM (SELECT * FROM current_lines WHERE player_id IS NOT NULL)
UNPIVOT INCLUDE NULLS (amount FOR stat IN (pass_yds, pass_tds, pass_ints, rush_yds, rush_tds,
                                           rec_rec, rec_yds, rec_tds, fumbles_lost))
