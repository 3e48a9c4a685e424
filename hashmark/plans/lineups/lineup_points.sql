-- uses: ingest_rosters_weekly, scored_spots
SELECT league_id, week, entry_no, roster_id,
       round(coalesce(sum(pts) FILTER (started), 0), 6) AS starter_pts,
       round(coalesce(sum(pts) FILTER (NOT started), 0), 6) AS bench_pts,
       (count(*) FILTER (started AND pts IS NULL))::INT AS idle_starters,
       max(coalesce(custom_points, points)) AS reported_pts,
       round(reported_pts - starter_pts, 6) AS gap
FROM ingest_rosters_weekly LEFT JOIN scored_spots USING (league_id, week, entry_no)
GROUP BY league_id, week, entry_no, roster_id
