-- uses: games_against_clubs
WITH clubs AS (
    SELECT season, opponent_team, position, count(DISTINCT week)::INT AS games,
           round(sum(fantasy_pts), 6) AS pts_allowed, round(pts_allowed / games, 6) AS pts_per_game
    FROM games_against_clubs
    GROUP BY season, opponent_team, position
)
SELECT *, (rank() OVER (PARTITION BY season, position ORDER BY pts_per_game DESC))::INT AS ease_rank
FROM clubs
