-- uses: projection_entries
SELECT season, week, page, entry_no, player_id, position, fantasy_pts, full_name
FROM projection_entries
WHERE newest
