-- The first complete listing of each statistics id in each season.
SELECT season::SMALLINT AS season, player_id AS gsis_id, sleeper_id, player_name AS full_name,
       position, seq
FROM season_rosters
WHERE player_id IS NOT NULL AND sleeper_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY season, player_id ORDER BY seq) = 1
