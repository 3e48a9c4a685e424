-- Club roster payloads that are JSON objects.
SELECT DISTINCT seq, team, TRY_CAST(payload AS JSON) AS doc
FROM team_roster_payloads
WHERE json_type(doc) = 'OBJECT'
