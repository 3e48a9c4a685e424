-- Season totals valued for leagues of 12 and of 10 teams.
-- uses: season_totals, host_players, default_lineup
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY teams, season, position
                                 ORDER BY fantasy_pts_season DESC, player_id) AS r
    FROM (SELECT *, unnest([12, 10]) AS teams FROM season_totals)
    LEFT JOIN host_players USING (season, player_id)
    LEFT JOIN default_lineup USING (position)
), valued AS (
    SELECT *, min(fantasy_pts_season::DOUBLE) FILTER (r <= starters * teams + 1)
                  OVER (PARTITION BY teams, season, position) AS replacement_pts,
           fantasy_pts_season::DOUBLE - replacement_pts AS vor
    FROM ranked
)
SELECT *, count(*) FILTER (vor > 0) OVER (PARTITION BY teams, season, position) AS n,
       CASE WHEN position IS NULL THEN NULL WHEN vor IS NULL OR vor <= 0 THEN 99 WHEN n < 5 THEN 1
            ELSE greatest(1, ceil(5 * (r - 1) / (n - 1))) END::INT AS tier
FROM valued
