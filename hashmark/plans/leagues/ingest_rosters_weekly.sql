-- uses: polled_entries, current_leagues
SELECT league_id, season, week, entry_no, roster_id, matchup_id, points, custom_points, starters,
       players
FROM polled_entries JOIN current_leagues USING (league_id)
WHERE newest AND week BETWEEN 1 AND 18
