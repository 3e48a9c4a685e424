-- The name and position of each host id in each season.
-- uses: build_crosswalk
SELECT season, sleeper_id AS player_id, full_name AS player_name, position
FROM build_crosswalk
QUALIFY row_number() OVER (PARTITION BY season, sleeper_id ORDER BY seq) = 1
