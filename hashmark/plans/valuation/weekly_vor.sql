-- uses: score_weekly, host_players, default_lineup
WITH weeks AS (
    SELECT season, week, player_id, round(sum(fantasy_pts), 6) AS fantasy_pts
    FROM score_weekly WHERE player_id IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY season, week, position
                                 ORDER BY fantasy_pts DESC, player_id) AS r
    FROM weeks LEFT JOIN host_players USING (season, player_id)
    LEFT JOIN default_lineup USING (position)
), valued AS (
    SELECT *, min(fantasy_pts) FILTER (r <= starters * 12 + 1)
                  OVER (PARTITION BY season, week, position) AS replacement_pts,
           round(fantasy_pts - replacement_pts, 6) AS vor
    FROM ranked
), counted AS (
    SELECT *, count(*) FILTER (vor > 0) OVER (PARTITION BY season, week, position) AS n FROM valued
)
SELECT season, week, player_id, position, fantasy_pts, replacement_pts, vor,
       CASE WHEN position IS NULL THEN NULL WHEN vor IS NULL OR vor <= 0 THEN 99 WHEN n < 5 THEN 1
            ELSE greatest(1, ceil(5 * (r - 1) / (n - 1))) END::INT AS tier
FROM counted
