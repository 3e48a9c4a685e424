-- One quote per series and snapshot: its lowest real ADP.
-- uses: market_snapshots
SELECT season, source, coalesce(teams, 0) AS teams, full_name, seq, min(adp) AS adp
FROM market_snapshots
WHERE full_name IS NOT NULL AND adp > 0
GROUP BY ALL
