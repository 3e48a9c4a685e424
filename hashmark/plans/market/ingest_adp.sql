-- uses: market_entries, build_crosswalk
SELECT season, source, teams, sleeper_id AS player_id, market_entries.position, adp
FROM market_entries JOIN build_crosswalk USING (season, full_name)
