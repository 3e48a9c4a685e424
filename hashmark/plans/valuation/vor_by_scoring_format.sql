-- uses: stat_amounts, season_vor, default_lineup
WITH totals AS (
    SELECT format_name, season, player_id, round(sum(amount * weight), 6)::FLOAT AS pts
    FROM stat_amounts JOIN scoring_rules USING (stat)
    GROUP BY ALL
), ranked AS (
    SELECT totals.*, position, starters, vor AS default_vor,
           row_number() OVER (PARTITION BY format_name, season, position
                              ORDER BY pts DESC, player_id) AS r
    FROM totals JOIN season_vor USING (season, player_id) LEFT JOIN default_lineup USING (position)
), valued AS (
    SELECT *, pts::DOUBLE - min(pts::DOUBLE) FILTER (r <= starters * 12 + 1)
                                OVER (PARTITION BY format_name, season, position) AS vor
    FROM ranked
), counted AS (
    SELECT *, count(*) FILTER (vor > 0) OVER (PARTITION BY format_name, season, position) AS n
    FROM valued
)
SELECT format_name, season, player_id, position, pts AS fantasy_pts_season, vor,
       CASE WHEN position IS NULL THEN NULL WHEN vor IS NULL OR vor <= 0 THEN 99 WHEN n < 5 THEN 1
            ELSE greatest(1, ceil(5 * (r - 1) / (n - 1))) END::INT AS tier,
       vor - default_vor AS vor_shift
FROM counted
