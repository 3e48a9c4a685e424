-- Each feed id's earliest listing.
-- uses: club_listings
SELECT player_id, sleeper_id, full_name, pos, team, player_id AS tank_id
FROM club_listings
WHERE player_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY seq, entry_no) = 1
