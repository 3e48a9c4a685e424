-- uses: season_vor
WITH moves AS (
    SELECT now.position, now.tier AS from_tier,
           CASE WHEN later.player_id IS NULL THEN 0 ELSE coalesce(later.tier, 99) END AS to_tier,
           coalesce(later.fantasy_pts_season::DOUBLE, 0) - now.fantasy_pts_season::DOUBLE AS change
    FROM season_vor AS now
    LEFT JOIN season_vor AS later ON later.player_id = now.player_id
        AND later.season = now.season + 1
    WHERE now.vor IS NOT NULL AND now.season + 1 IN (SELECT season FROM season_vor)
)
SELECT position, from_tier, to_tier, count(*) AS players,
       count(*) / sum(count(*)) OVER (PARTITION BY position, from_tier) AS share,
       avg(change) AS mean_pts_change
FROM moves
GROUP BY position, from_tier, to_tier
