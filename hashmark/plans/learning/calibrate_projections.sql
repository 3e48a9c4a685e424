-- uses: projected_and_actual, default_lineup
WITH starting AS (
    SELECT *, season = max(season) OVER () AS latest
    FROM projected_and_actual JOIN default_lineup USING (position)
), fits AS (
    SELECT position, count(*) AS pairs, count(DISTINCT projected_pts) >= 2 AS fitted,
           regr_slope(actual_pts, projected_pts) AS b,
               regr_intercept(actual_pts, projected_pts) AS a
    FROM starting WHERE NOT latest AND actual_pts IS NOT NULL
    GROUP BY position
)
SELECT season, week, player_id, position, projected_pts, coalesce(pairs, 0) AS train_pairs,
       if(fitted, b, 1) AS slope, if(fitted, a, 0) AS intercept,
       intercept + slope * projected_pts AS calibrated_pts
FROM starting LEFT JOIN fits USING (position)
WHERE latest
