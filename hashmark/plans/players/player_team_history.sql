-- Runs of sightings with the same club and position.
-- uses: club_listings
WITH seen AS (
    SELECT * FROM club_listings
    WHERE player_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY player_id, seq ORDER BY entry_no) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY seq)
              - row_number() OVER (PARTITION BY player_id, team, pos ORDER BY seq) AS island
    FROM seen
), runs AS (
    SELECT player_id, team, pos, min(seq) AS from_seq, count(*)::INT AS sightings
    FROM islands GROUP BY player_id, team, pos, island
)
SELECT player_id, (row_number() OVER in_time)::INT AS version_no, team, pos, from_seq,
       lead(from_seq) OVER in_time AS to_seq, sightings
FROM runs
WINDOW in_time AS (PARTITION BY player_id ORDER BY from_seq)
