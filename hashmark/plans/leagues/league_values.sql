-- Every player's season valued under every league's own settings.
-- uses: league_weights, league_lineups, current_leagues, stat_amounts, host_players
WITH totals AS (
    SELECT league_id, season, player_id, round(sum(amount * weight), 6)::FLOAT AS pts
    FROM (SELECT season, player_id, stat, sum(amount) AS amount FROM stat_amounts GROUP BY ALL)
    JOIN league_weights USING (season, stat)
    WHERE weight != 0
    GROUP BY ALL
), ranked AS (
    SELECT totals.*, position, openings, teams,
           row_number() OVER (PARTITION BY league_id, position ORDER BY pts DESC, player_id) AS r
    FROM totals JOIN current_leagues USING (league_id, season)
    JOIN host_players USING (season, player_id)
    LEFT JOIN league_lineups USING (league_id, position)
), valued AS (
    SELECT *, pts::DOUBLE - min(pts::DOUBLE) FILTER (r <= if(openings < 0, 0, openings) * teams + 1)
                                OVER (PARTITION BY league_id, position) AS vor
    FROM ranked
)
SELECT *, count(*) FILTER (vor > 0) OVER (PARTITION BY league_id, position) AS n,
       CASE WHEN position IS NULL THEN NULL WHEN vor IS NULL OR vor <= 0 THEN 99 WHEN n < 5 THEN 1
            ELSE greatest(1, ceil(5 * (r - 1) / (n - 1))) END::INT AS tier
FROM valued
