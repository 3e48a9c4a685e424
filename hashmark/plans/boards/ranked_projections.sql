-- Each week's projections valued and ranked for leagues of 12 and of 10 teams.
-- uses: ingest_projections, default_lineup
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY teams, season, week, position
                                 ORDER BY fantasy_pts DESC, page, entry_no) AS r
    FROM (SELECT *, unnest([12, 10]) AS teams FROM ingest_projections)
    LEFT JOIN default_lineup USING (position)
), valued AS (
    SELECT *, fantasy_pts - min(fantasy_pts) FILTER (r <= starters * teams + 1)
                                OVER (PARTITION BY teams, season, week, position) AS vor
    FROM ranked
), tiered AS (
    SELECT *, count(*) FILTER (vor > 0) OVER (PARTITION BY teams, season, week, position) AS n,
           CASE WHEN position IS NULL THEN NULL WHEN vor IS NULL OR vor <= 0 THEN 99
                WHEN n < 5 THEN 1 ELSE greatest(1, ceil(5 * (r - 1) / (n - 1))) END::INT AS tier
    FROM valued
)
SELECT *, (row_number() OVER (PARTITION BY teams, season, week
                              ORDER BY tier, vor DESC, page, entry_no))::INT AS board_rank
FROM tiered
