-- uses: projection_entries, projection_flatten, ingest_player_directory
WITH weights(stat, weight) AS (
    VALUES ('pass_passyds', 0.04), ('pass_passtd', 4), ('pass_int', -2), ('rush_rushyds', 0.1),
           ('rush_rushtd', 6), ('rec_receptions', 0.5), ('rec_recyds', 0.1), ('rec_rectd', 6),
           ('fumbles_lost', -2)
), scores AS (
    SELECT seq, entry_no, round(sum(value * weight), 6) AS projected_pts
    FROM projection_flatten JOIN weights USING (stat)
    GROUP BY ALL
)
SELECT season, week, sleeper_id AS player_id, position, fantasy_pts AS feed_pts, projected_pts
FROM projection_entries JOIN scores USING (seq, entry_no)
JOIN ingest_player_directory USING (player_id)
WHERE newest AND sleeper_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, week, sleeper_id ORDER BY page, entry_no) = 1
