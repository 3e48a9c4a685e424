-- uses: score_weekly
SELECT count(*) AS row_count, coalesce(list_sort(list(DISTINCT season)), []) AS seasons,
       count(DISTINCT player_id) AS players, min(fantasy_pts) AS min_pts,
       max(fantasy_pts) AS max_pts
FROM score_weekly
