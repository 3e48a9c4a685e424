-- Roster spots with their points under the league's weights, null for a player without stats.
-- uses: roster_spots, stat_amounts, league_weights
SELECT league_id, season, week, entry_no, player_id, started, round(sum(amount * weight), 6) AS pts
FROM roster_spots
LEFT JOIN stat_amounts USING (season, week, player_id)
LEFT JOIN league_weights USING (league_id, season, stat)
GROUP BY ALL
