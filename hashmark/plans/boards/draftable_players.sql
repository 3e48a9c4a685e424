-- Valued players with their names, without the positions that nobody drafts.
-- uses: season_values
SELECT season, player_id, player_name, position, fantasy_pts_season, vor, tier
FROM season_values
WHERE teams = 12 AND (position IS NULL OR position NOT IN ('DB', 'DL', 'LB', 'P'))
