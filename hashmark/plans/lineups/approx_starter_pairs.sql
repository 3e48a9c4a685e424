-- uses: roster_spots
WITH pairs AS (
    SELECT season, a.player_id AS player_a, b.player_id AS player_b, count(*) AS lineups
    FROM roster_spots AS a JOIN roster_spots AS b USING (league_id, season, week, entry_no)
    WHERE a.started AND b.started AND a.player_id < b.player_id
    GROUP BY ALL
)
SELECT season,
       (row_number() OVER (PARTITION BY season
                           ORDER BY lineups DESC, player_a, player_b))::INT AS pair_rank,
       player_a, player_b, lineups
FROM pairs
QUALIFY pair_rank <= 100
