-- User and matchup payloads that are arrays of objects, and whether each is its request's newest.
SELECT *, seq = max(seq) OVER (PARTITION BY feed, league_id, week) AS newest
FROM (
    SELECT 'league_user_payloads' AS feed, seq, league_id, NULL AS week,
           TRY_CAST(payload AS JSON) AS doc
    FROM league_user_payloads
    UNION
    SELECT 'matchup_payloads', seq, league_id, week, TRY_CAST(payload AS JSON) FROM matchup_payloads
)
WHERE json_type(doc) = 'ARRAY' AND len([t FOR t IN json_type(doc, '$[*]') IF t != 'OBJECT']) = 0
