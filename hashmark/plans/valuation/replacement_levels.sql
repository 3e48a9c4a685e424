-- uses: season_vor
WITH pools AS (
    SELECT season, position, list(fantasy_pts_season::DOUBLE ORDER BY fantasy_pts_season DESC)
        AS pool
    FROM season_vor GROUP BY ALL
), grid AS (
    SELECT *, upper(slot) AS position, unnest([8, 10, 12, 14]) AS teams
    FROM (SELECT *, unnest((SELECT list(DISTINCT season) FROM pools)) AS season
        FROM roster_settings)
)
SELECT season, lineup_name, slot, teams, position, coalesce(len(pool), 0) AS pool_size,
       pool[least(greatest(starters, 0) * teams + 1, len(pool))] AS replacement_pts
FROM grid LEFT JOIN pools USING (season, position)
