-- uses: score_weekly
SELECT season, player_id, count(*) AS games, count(DISTINCT fantasy_pts) AS distinct_pts,
       avg(fantasy_pts) AS mean_pts, min(fantasy_pts) AS min_pts, max(fantasy_pts) AS max_pts,
       median(fantasy_pts) AS median_pts, stddev_samp(fantasy_pts) AS std_pts,
       var_samp(fantasy_pts) AS var_pts,
       CASE WHEN bool_or(fantasy_pts = 0) THEN 0 ELSE product(fantasy_pts) END AS prod_pts,
       first(fantasy_pts ORDER BY week, seq) AS first_pts,
       last(fantasy_pts ORDER BY week, seq) AS last_pts
FROM score_weekly
WHERE player_id IS NOT NULL
GROUP BY season, player_id
