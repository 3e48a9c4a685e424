-- Each league's newest accepted payload.
-- uses: accepted_leagues
SELECT *, coalesce(TRY_CAST(doc ->> '$.total_rosters' AS INT), 12) AS teams
FROM accepted_leagues
QUALIFY seq = max(seq) OVER (PARTITION BY league_id)
