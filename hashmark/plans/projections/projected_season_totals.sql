-- uses: ingest_projections
SELECT season, player_id, round(sum(fantasy_pts), 6)::FLOAT AS fantasy_pts_season,
       count(DISTINCT week)::INT AS weeks
FROM ingest_projections
WHERE player_id IS NOT NULL
GROUP BY ALL
