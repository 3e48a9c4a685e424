-- uses: projected_and_actual, default_lineup
SELECT coalesce(season, 0)::SMALLINT AS season, coalesce(position, 'ALL') AS position,
       count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
       CASE WHEN count(DISTINCT projected_pts) > 1 AND count(DISTINCT actual_pts) > 1
            THEN corr(projected_pts, actual_pts) END AS correlation
FROM (
    SELECT *, projected_pts - actual_pts AS miss
    FROM projected_and_actual JOIN default_lineup USING (position)
    WHERE actual_pts IS NOT NULL
)
GROUP BY ROLLUP (season, position)
HAVING count(*) > 0
