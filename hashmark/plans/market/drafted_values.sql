-- Valued player-seasons with their earliest pick in any market.
-- uses: season_vor, ingest_adp
SELECT season, player_id, season_vor.position, vor, min(adp) AS pick
FROM season_vor JOIN ingest_adp USING (season, player_id)
WHERE adp > 0 AND vor IS NOT NULL
GROUP BY ALL
