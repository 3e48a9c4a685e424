-- The projections of every player whom a league has rostered, under that league's weights.
-- uses: projection_stat_lines, ingest_player_directory, league_weights, roster_spots
WITH hosted AS (
    SELECT lines.* REPLACE (sleeper_id AS player_id)
    FROM projection_stat_lines AS lines JOIN ingest_player_directory USING (player_id)
    WHERE sleeper_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY season, week, sleeper_id ORDER BY page, entry_no) = 1
), amounts AS (
    SELECT * FROM hosted UNPIVOT INCLUDE NULLS (amount FOR stat IN (
        pass_yds, pass_tds, pass_ints, rush_yds, rush_tds, rec_rec, rec_yds, rec_tds, fumbles_lost))
)
SELECT league_id, week, player_id, position,
       round(sum(coalesce(amount, 0) * weight), 6) AS projected_pts
FROM (SELECT DISTINCT league_id, season, player_id FROM roster_spots)
JOIN amounts USING (season, player_id)
JOIN league_weights USING (league_id, stat)
GROUP BY ALL
