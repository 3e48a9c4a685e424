-- uses: season_values
SELECT season, player_id, position, fantasy_pts_season, replacement_pts, vor, tier
FROM season_values
WHERE teams = 12
