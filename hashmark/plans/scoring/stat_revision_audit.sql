-- uses: stat_versions
WITH sent AS (
    SELECT DISTINCT gsis_id, season, week, seq, landed_at, round(pts, 6) AS pts,
           [pass_yds, pass_tds, pass_ints, rush_yds, rush_tds, rec_rec, rec_yds, rec_tds,
            fumbles_lost] AS stats
    FROM stat_versions
    WHERE gsis_id IS NOT NULL
), compared AS (
    SELECT *, lag(stats, 1, stats) OVER (line ORDER BY seq) IS DISTINCT FROM stats AS changed,
           landed_at > min(landed_at) OVER (line ORDER BY seq DESC) AS stale
    FROM sent
    WINDOW line AS (PARTITION BY gsis_id, season, week)
)
SELECT gsis_id, season, week, count(*) AS versions, count(*) FILTER (changed) AS changes,
       arg_min(pts, seq) AS first_pts, arg_max(pts, seq) AS last_pts,
       count(*) FILTER (stale) AS stale_arrivals
FROM compared
GROUP BY ALL
HAVING count(*) >= 2
