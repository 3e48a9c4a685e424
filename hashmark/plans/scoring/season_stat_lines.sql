-- uses: score_weekly
SELECT season, player_id, avg(fantasy_pts)::FLOAT AS fantasy_pts_season,
       coalesce(sum(rush_yds), 0) AS rush_yds, avg(pass_yds) AS pass_yds, max(rec_yds) AS rec_yds,
       median(rec_rec) AS rec_rec,
       last(rec_tds ORDER BY week, seq) FILTER (rec_tds IS NOT NULL) AS rec_tds
FROM score_weekly
WHERE player_id IS NOT NULL
GROUP BY season, player_id
