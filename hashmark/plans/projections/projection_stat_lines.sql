-- uses: projection_entries, projection_flatten
SELECT season, week, page, entry_no, e.player_id, position, fantasy_pts, full_name,
       max(value) FILTER (stat = 'pass_passyds') AS pass_yds,
       max(value) FILTER (stat = 'pass_passtd') AS pass_tds,
       max(value) FILTER (stat = 'pass_int') AS pass_ints,
       max(value) FILTER (stat = 'rush_rushyds') AS rush_yds,
       max(value) FILTER (stat = 'rush_rushtd') AS rush_tds,
       max(value) FILTER (stat = 'rec_receptions') AS rec_rec,
       max(value) FILTER (stat = 'rec_recyds') AS rec_yds,
       max(value) FILTER (stat = 'rec_rectd') AS rec_tds,
       max(value) FILTER (stat = 'fumbles_lost') AS fumbles_lost
FROM projection_entries AS e JOIN projection_flatten USING (seq, entry_no, season, week)
WHERE newest
GROUP BY ALL
