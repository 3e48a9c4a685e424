-- The difference between a full build and one from the lines that landed before the cut-off.
-- uses: stat_versions, current_lines, season_vor, default_lineup
WITH early_lines AS (
    SELECT gsis_id, season, week, arg_max(pts, seq) AS early_pts
    FROM stat_versions WHERE landed_at < '2024-12-01' GROUP BY ALL
), totals AS (
    SELECT season, player_id, round(sum(early_pts), 6)::FLOAT AS old_pts
    FROM early_lines JOIN current_lines USING (gsis_id, season, week)
    GROUP BY ALL
), ranked AS (
    SELECT totals.*, position, starters,
           row_number() OVER (PARTITION BY season, position ORDER BY old_pts DESC, player_id) AS r
    FROM totals JOIN season_vor USING (season, player_id) LEFT JOIN default_lineup USING (position)
), valued AS (
    SELECT *, old_pts::DOUBLE - min(old_pts::DOUBLE) FILTER (r <= starters * 12 + 1)
                                    OVER (PARTITION BY season, position) AS old_vor
    FROM ranked
), early AS (
    SELECT *, count(*) FILTER (old_vor > 0) OVER (PARTITION BY season, position) AS n,
           CASE WHEN position IS NULL THEN NULL WHEN old_vor IS NULL OR old_vor <= 0 THEN 99
                WHEN n < 5 THEN 1 ELSE greatest(1, ceil(5 * (r - 1) / (n - 1))) END::INT AS old_tier
    FROM valued
)
SELECT season, player_id, if(old_pts IS NULL, 'insert', 'update') AS change,
       old_pts, fantasy_pts_season AS new_pts, old_vor, vor AS new_vor, old_tier, tier AS new_tier
FROM season_vor LEFT JOIN early USING (season, player_id)
WHERE (old_pts, old_vor, old_tier) IS DISTINCT FROM (new_pts, new_vor, new_tier)
