-- uses: projections_rescored, default_lineup
WITH remaining AS (
    SELECT season, from_week::TINYINT AS from_week, player_id, arg_min(position, week) AS position,
           count(*)::INT AS weeks_left, round(sum(projected_pts), 6) AS remaining_pts
    FROM (SELECT *, unnest(range(1, week + 1)) AS from_week FROM projections_rescored
        WHERE week <= 18)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY season, from_week, position
                                 ORDER BY remaining_pts DESC, player_id) AS r
    FROM remaining JOIN default_lineup USING (position)
), valued AS (
    SELECT *, round(remaining_pts - min(remaining_pts) FILTER (r <= starters * 12 + 1)
                                        OVER (PARTITION BY season, from_week, position), 6) AS vor
    FROM ranked
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY season, from_week, position) AS n FROM valued
        WHERE vor > 0
)
SELECT season, from_week, player_id, position, weeks_left, remaining_pts, vor,
       CASE WHEN n < 5 THEN 1 ELSE greatest(1, ceil(5 * (r - 1) / (n - 1))) END::INT AS tier
FROM counted
