-- uses: weekly_vor
WITH marked AS (
    SELECT *, count(*) FILTER (vor IS NULL OR vor <= 0)
                  OVER (PARTITION BY season, player_id ORDER BY week) AS duds
    FROM weekly_vor
)
SELECT season, week, player_id, fantasy_pts, lag(fantasy_pts) OVER so_far AS previous_pts,
       round(sum(fantasy_pts) OVER so_far, 6) AS to_date_pts,
       round(sum(fantasy_pts) OVER recent, 6) / count(*) OVER recent AS form_pts,
       (count(*) FILTER (vor > 0)
            OVER (PARTITION BY season, player_id, duds ORDER BY week))::INT AS streak
FROM marked
WINDOW so_far AS (PARTITION BY season, player_id ORDER BY week),
       recent AS (PARTITION BY season, player_id ORDER BY week RANGE 3 PRECEDING)
