-- uses: league_values, league_lineups
SELECT league_id, season, player_id, position, vor,
       1 + greatest(teams * (200 - lineup_size), 0) * vor / sum(vor) OVER (PARTITION BY league_id)
           AS price
FROM league_values
JOIN (SELECT league_id, sum(greatest(openings, 0)) AS lineup_size FROM league_lineups GROUP BY ALL)
USING (league_id)
WHERE vor > 0
