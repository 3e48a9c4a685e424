-- uses: projection_stat_lines, default_lineup
WITH amounts AS (
    SELECT * EXCLUDE (fantasy_pts) FROM projection_stat_lines
    UNPIVOT INCLUDE NULLS (amount FOR stat IN (pass_yds, pass_tds, pass_ints, rush_yds, rush_tds,
                                               rec_rec, rec_yds, rec_tds, fumbles_lost))
), scored AS (
    SELECT format_name, season, week, page, entry_no, player_id, full_name, position,
           round(sum(coalesce(amount, 0) * weight), 6) AS fantasy_pts
    FROM amounts JOIN scoring_rules USING (stat)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY format_name, season, week, position
                                 ORDER BY fantasy_pts DESC, page, entry_no) AS r
    FROM scored LEFT JOIN default_lineup USING (position)
), valued AS (
    SELECT *, round(fantasy_pts - min(fantasy_pts) FILTER (r <= starters * 12 + 1)
                        OVER (PARTITION BY format_name, season, week, position), 6) AS vor
    FROM ranked
), tiered AS (
    SELECT *,
           count(*) FILTER (vor > 0) OVER (PARTITION BY format_name, season, week, position) AS n,
           CASE WHEN position IS NULL THEN NULL WHEN vor IS NULL OR vor <= 0 THEN 99
                WHEN n < 5 THEN 1 ELSE greatest(1, ceil(5 * (r - 1) / (n - 1))) END::INT AS tier
    FROM valued
)
SELECT format_name, season, week,
       (row_number() OVER (PARTITION BY format_name, season, week
                           ORDER BY tier, vor DESC, page, entry_no))::INT AS board_rank,
       player_id, full_name, position, fantasy_pts, vor, tier
FROM tiered
QUALIFY board_rank <= 150
