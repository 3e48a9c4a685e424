-- uses: season_values
SELECT season, position, r::INT AS pool_rank, player_id, fantasy_pts_season,
       r = max(r) OVER (PARTITION BY season, position) AS is_replacement
FROM season_values
WHERE teams = 12 AND r <= starters * teams + 1
